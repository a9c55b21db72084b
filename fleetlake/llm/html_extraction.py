"""Main text of web pages, by wrappers inferred from all pages of a host.

A wrapper is a union-free regular expression over a host's markup: tags, slots for text,
optional parts ``(?``, repeated parts ``(+`` and parts that are both ``(*``.  It starts as the markup of one page and
is aligned with one page after the other; where they differ, the part that only one of
them has becomes optional, or repeated if it follows its own copy.  Each page is then
aligned with the wrapper of its host.  The article is the text in those slots that lie in
the article's element, without parts in which all text is the same on the host's pages, such
as notices and adverts.  Headings and phrases that recur amid an article's own text stay.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialize

#: A drawing that ends in its own tag has no content to skip; the other elements can't end so.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<svg\b[^>]*+(?<!/)>.*?(?:</svg\s*+>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+(?:>|\Z)|[^<]++|<""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article, and words in class names that mark such parts.
_ASIDE = frozenset("aside button dialog footer head menu nav select".split())
#: Elements that hold articles; class names such as ``has-sidebar`` tell what else is on the page.
_HOLDERS = frozenset("html body main article".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|related|"
    r"replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
#: Elements that texts are made of; around them stand the parts of a page.
_FLOW = frozenset("address blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Optional groups, repeated ones, and those that are both.
_GROUPS = ("(?", "(+", "(*")
#: Stands for a text in a wrapper.
SLOT = "#"
_ROUNDS = 64
#: A text belongs to the template if at least so many different pages, and nine tenths of those with its slot, have it.
_SHARED_PAGES = 3


#: Whether an element is set aside: not at all, by its names unless it holds the article, or always.
_KEPT, _NAMED, _NEVER = range(3)


def _elements(page: str) -> Iterator[tuple[str, str, int]]:
    """Tags and texts in order: ``(kind, name or text, whether it is set aside)``.

    Kinds are ``open``, ``close`` and ``text``.  Names of elements include their first class or id.
    """
    for match in _TOKEN.finditer(page):
        raw = match[0]
        if match[3]:
            tag = match[3].lower()
            if match[2]:
                yield "close", tag, _KEPT
                continue
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[4])) if match[4] else ""
            named = tag == "form" or tag not in _HOLDERS and names and _ASIDE_NAMES.search(names)
            yield "open", f"{tag}.{names.split()[0]}" if names.split() else tag, _NEVER if tag in _ASIDE else _NAMED if named else _KEPT
        elif raw[0] != "<" or raw == "<":
            yield "text", raw, _KEPT


def _walk(page: str, holding: frozenset[str] = frozenset()) -> Iterator[tuple[str, list[str], int, str]]:
    """Like ``_elements``, with the open block elements, and whether one of them is set aside.

    Those in ``holding`` are not set aside by their names.

    End tags that are missing are supplied: a block ends an open paragraph, and an element
    that ends also ends those inside it.
    """
    path: list[str] = []
    aside: list[int] = []
    for kind, name, apart in _elements(page):
        tag = name.split(".")[0]
        if kind == "text":
            yield kind, path, max(aside, default=_KEPT), name
        elif tag in _BLOCKS:
            tags = [x.split(".")[0] for x in path]
            if kind == "close":
                if tag in tags:
                    depth = len(tags) - 1 - tags[::-1].index(tag)
                    del path[depth:], aside[depth:]
            else:
                if tags and tags[-1] == "p" or tags and tags[-1] == tag == "li":
                    path.pop(), aside.pop()
                if tag not in _VOID:
                    # A page header is set aside; a heading inside the article is not.
                    path.append(name)
                    header = tag == "header" and not {"article", "main"} & set(tags)
                    aside.append(_NEVER if header else _KEPT if apart == _NAMED and name in holding else apart)
            yield kind, path, max(aside, default=_KEPT), name
        elif tag == "br":
            yield "text", path, max(aside, default=_KEPT), " "


def _folded(tokens: list, places: list) -> tuple[tuple, list]:
    """Tokens with neighbouring equal runs folded into one repeated group.

    ``places`` has, for each token, the places of its texts within it; they are folded alike.
    """
    for width in range(1, 9):
        done, done_places, i = [], [], 0
        while i < len(tokens):
            run = tokens[i : i + width]
            count = 1
            while len(run) == width and tokens[i + count * width : i + (count + 1) * width] == run:
                count += 1
            if count > 1:
                same = width == 1 and run[0][0] == "(+"
                done.append(run[0] if same else ("(+", *run))
                inner = enumerate(places[i : i + count * width])
                done_places.append([place if same else (k % width, *place) for k, part in inner for place in part])
                i += count * width
            else:
                done.append(tokens[i])
                done_places.append(places[i])
                i += 1
        tokens, places = done, done_places
    return tuple(tokens), places


def _read(page: str, holding: frozenset[str] = frozenset()) -> tuple[tuple, list, list[tuple[str, list[str], int]]]:
    """A page's folded markup, the places of its texts, and the texts: ``(text, open elements, whether set aside)``."""
    tokens, places, texts = [], [], []
    block, around = [], ([], _KEPT)
    for kind, path, apart, name in chain(_walk(page, holding), [("close", [], _KEPT, "")]):
        if kind == "text":
            if not block:
                around = (list(path), apart)
            block.append(name)
            continue
        if text := "".join(block).strip():
            tokens.append((SLOT,))
            places.append([()])
            texts.append((text, *around))
        block = []
        if name:
            tokens.append((f"<{'/' * (kind == 'close')}{name}>",))
            places.append([])
    return *_folded(tokens, places), texts


def page_markup(page: str) -> tuple[tuple, dict[str, int]]:
    """A page as a wrapper of its own, and the characters of text in each of its elements."""
    markup, _, texts = _read(page)
    held = Counter()
    for text, path, apart in texts:
        if apart != _NEVER:
            for element in set(path):
                held[element] += len(text)
    return markup, dict(held)


def _body(token: tuple) -> tuple:
    """The tokens in a group; a single token is its own body."""
    return token[1:] if token[0] in _GROUPS else (token,)


def _grouped(body: tuple, *marks: str) -> tuple:
    """A body that is optional or repeated if any of the marks says so."""
    optional, repeated = (any(mark in kinds for mark in marks) for kinds in (("(?", "(*"), ("(+", "(*")))
    return ("(*" if optional and repeated else "(?" if optional else "(+", *body) if optional or repeated else body[0]


def matching_runs(one: Sequence, other: Sequence) -> list[tuple[int, int, int]]:
    """Runs that two sequences have in common, in order: ``(place in one, place in other, length)``.

    The longest common run comes first (the earliest of several), then the longest ones before and after it,
    and so on, whatever the lengths of the sequences.  Runs are compared by numbers: those of a power of
    two in length have one each, and any other run is told by its first and last such part.
    """
    numbers: dict = {}
    named = [[numbers.setdefault(token, len(numbers)) for token in chain(one, other)]]

    def runs(start: int, end: int, size: int) -> Iterable:
        level = size.bit_length() - 1
        while len(named) <= level:
            pairs: dict = {}
            half = 1 << len(named) - 1
            named.append([pairs.setdefault(pair, len(pairs)) for pair in zip(named[-1], named[-1][half:], strict=False)])
        last = end - size + 1
        rest = size - (1 << level)
        return zip(named[level][start:last], named[level][start + rest : last + rest], strict=True) if rest else named[level][start:last]

    found = []
    gaps = [(0, len(one), len(one), len(one) + len(other), len(one))]
    while gaps:
        start, end, other_start, other_end, most = gaps.pop()
        most = min(most, end - start, other_end - other_start)
        size = 0
        while size < most:
            middle = (size + most + 1) // 2
            if set(runs(start, end, middle)).isdisjoint(runs(other_start, other_end, middle)):
                most = middle - 1
            else:
                size = middle
        if not size:
            continue
        places: dict = {}
        for to, run in enumerate(runs(other_start, other_end, size), other_start):
            places.setdefault(run, []).append(to)
        for at, run in enumerate(runs(start, end, size), start):
            there = places.get(run)
            if at >= start and there and there[-1] >= other_start:
                to = there[bisect_left(there, other_start)]
                found.append((at, to - len(one), size))
                gaps.append((start, at, other_start, to, size - 1))
                start, other_start = at + size, to + size
        gaps.append((start, end, other_start, other_end, size - 1))
    return sorted(found)


def _alignment(one: tuple, other: tuple) -> list[tuple[int, int, int]]:
    return matching_runs([_body(token) for token in one], [_body(token) for token in other])


def merge_wrappers(one: tuple, other: tuple) -> tuple:
    """The wrapper that fits whatever either of two wrappers fits.

    Groups that only one of them has become optional where they stand, and are never put
    into further groups, so that wrappers don't nest deeper with each page.
    """
    merged: list = []

    def optional(part: tuple) -> None:
        for in_group, run in groupby(part, lambda token: token[0] in _GROUPS):
            run = tuple(run)
            if in_group:
                groups = [_grouped(_body(token), token[0], "(?") for token in run]
            elif tuple(merged[-len(run) :]) == run:
                del merged[-len(run) :]
                groups = [("(+", *run)]
            else:
                groups = [("(?", *run)]
            for group in groups:
                if not merged or merged[-1] != group:
                    merged.append(group)

    i = k = 0
    for at, to, size in [*_alignment(one, other), (len(one), len(other), 0)]:
        optional(one[i:at])
        optional(other[k:to])
        i, k = at + size, to + size
        merged += [_grouped(_body(x), x[0], y[0]) for x, y in zip(one[at:i], other[to:k], strict=True)]
    return tuple(merged)


def _as_tuple(value):
    return tuple(_as_tuple(x) for x in value) if isinstance(value, list) else value


_WRAPPERS = "host string, wrapper string, held map<string,bigint>, pages bigint"


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each run of rows of the same host, however long the run."""
    host, wrapper, held, pages = None, (), Counter(), 0

    def row() -> pa.RecordBatch:
        columns = [pa.array([host], pa.string()), pa.array([json.dumps(wrapper)]), pa.array([list(held.items())], pa.map_(pa.string(), pa.int64())), pa.array([pages], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["host", "wrapper", "held", "pages"])

    for batch in batches:
        for r in batch.to_pylist():
            if pages and r["host"] != host:
                yield row()
                pages = 0
            found = _as_tuple(json.loads(r["wrapper"]))
            if not pages:
                host, wrapper, held = r["host"], found, Counter()
            elif found != wrapper:
                wrapper = merge_wrappers(wrapper, found)
            held.update(dict(r["held"]))
            pages += r["pages"]
    if pages:
        yield row()


def _markups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Pages of a host with equal markup become one row here, so that few rows of a large host are dealt out.
        alike: dict[tuple[str, tuple], tuple[Counter, list[int]]] = {}
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            markup, chars = page_markup(page or "")
            held, pages = alike.setdefault((host, markup), (Counter(), [0]))
            held.update(chars)
            pages[0] += 1
        columns = [
            pa.array([host for host, _ in alike], pa.string()), pa.array([json.dumps(markup) for _, markup in alike], pa.string()),
            pa.array([list(held.items()) for held, _ in alike.values()], pa.map_(pa.string(), pa.int64())), pa.array([pages[0] for _, pages in alike.values()], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "wrapper", "held", "pages"])


def article_element(wrapper: tuple, held: dict[str, int]) -> str:
    """The ``article`` or ``main`` element of a wrapper that holds a good part of the text.

    Without one it is the innermost element that holds all text outside of menus.
    """
    tags = re.findall(r"<([^/>]+)>", json.dumps(wrapper))
    most = max(held.values(), default=0)
    for tag in ("article", "main"):
        named = [x for x in dict.fromkeys(tags) if x.split(".")[0] == tag and held.get(x, 0) * 4 >= most]
        if named:
            return max(named, key=lambda x: held[x])
    inner = [x for x in dict.fromkeys(tags) if held.get(x, 0) == most and x.split(".")[0] not in ("p", "li", "td", "tr")]
    return inner[-1] if inner and most else "body"


def holding_elements(article: str, held: dict[str, int]) -> list[str]:
    """Elements with so much text that they must hold the article, whatever their names say."""
    least = held.get(article) or max(held.values(), default=0)
    return [element for element, chars in held.items() if chars * 10 >= least * 9]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for each host from ``host, html``: ``host, wrapper, article, holding``.

    Pages of equal markup count once.  Those of a large host are merged in many tasks
    first; each task holds one wrapper at a time.
    """
    markups = pages.mapInArrow(_markups, _WRAPPERS)
    part = F.pmod(F.xxhash64("wrapper"), F.lit(_ROUNDS))
    some = markups.repartition("host", part).sortWithinPartitions("host", "wrapper").mapInArrow(_merged, _WRAPPERS)
    whole = some.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(_merged, _WRAPPERS)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            helds = [dict(held) for held in batch["held"].to_pylist()]
            found = [article_element(_as_tuple(json.loads(wrapper)), held) for wrapper, held in zip(batch["wrapper"].to_pylist(), helds, strict=True)]
            holding = [holding_elements(article, held) for article, held in zip(found, helds, strict=True)]
            columns = [batch["host"], batch["wrapper"], pa.array(found, pa.string()), pa.array(holding, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "wrapper", "article", "holding"])

    return whole.mapInArrow(choose, "host string, wrapper string, article string, holding array<string>")


@lru_cache(maxsize=512)
def _aligned(wrapper: str, markup: tuple) -> list[int | None]:
    """For each token of a page's markup, its place in the wrapper, if it has one."""
    places: list[int | None] = [None] * len(markup)
    for i, k, size in _alignment(_as_tuple(json.loads(wrapper)), markup):
        places[k : k + size] = range(i, i + size)
    return places


def _number(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def article_slots(page: str, wrapper: str, article: str, holding: frozenset[str] = frozenset()) -> list[tuple[str, str, list[str]]]:
    """The wrapper's slots inside the article's element, each with the page's text there and the elements around it, in order.

    A page without that element is read from its ``article``, ``main`` or ``body`` instead.
    A text that the wrapper has no slot for counts by the elements around it.
    """
    markup, places, texts = _read(page, holding)
    inside = {x for _, path, _ in texts for x in path}
    root = article if article in inside else next((x for tag in ("article", "main", "body") for x in sorted(inside) if x.split(".")[0] == tag), None)
    slots = [None if at is None else ".".join(map(str, (at, *place))) for at, part in zip(_aligned(wrapper, markup), places, strict=True) for place in part]
    found = []
    for slot, (text, path, apart) in zip(slots, texts, strict=True):
        text = " ".join(html.unescape(text).split())
        if text and not apart and (root is None or root in path):
            found.append((slot or "/".join(path), text, path))
    return found


_KNOWN = ("html", "wrapper", "article", "holding")


def without_template(slots: list[tuple[str, str, list[str]]], shared: set[int]) -> list[str]:
    """The texts of a page's slots, without parts of the page that hold nothing but shared texts.

    A heading that stands alone in its part belongs to what follows it, and stays.
    """
    own, parts = set(), []
    for slot, text, path in slots:
        size = len(path)
        while size and path[size - 1].split(".")[0] in _FLOW:
            size -= 1
        heading = bool(path) and path[-1].split(".")[0] in _HEADINGS
        parts.append((text, tuple(path[:size]), heading))
        if _number(slot, text) not in shared:
            own.update(tuple(path[:i]) for i in range(len(path) + 1))
    more = {part for _, part, heading in parts if not heading}
    return [text for text, part, _ in parts if part in own or part not in more]


def _slots_of(batch: pa.RecordBatch) -> Iterator[list[tuple[str, str, list[str]]]]:
    for page, wrapper, article, holding in zip(*[batch[name].to_pylist() for name in _KNOWN], strict=True):
        yield article_slots(page, wrapper or "[]", article or "article", frozenset(holding or ()))


def shared_texts(pages: DataFrame) -> DataFrame:
    """Numbers of the slots and texts that a host's pages share: ``host, shared``.

    Pages with the same article count once, so that copies don't make it a template.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, slots in zip(batch["host"].to_pylist(), _slots_of(batch), strict=True):
                page = _number(*[text for _, text, _ in slots])
                rows += [(host, _number(slot), _number(slot, text), page) for slot, text in {slot[:2] for slot in slots}]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *[pa.array(c, pa.int64()) for c in columns[1:]]], names=["host", "slot", "text", "page"])

    seen = materialize(pages.select("host", *_KNOWN).mapInArrow(run, "host string, slot bigint, text bigint, page bigint").distinct())
    having = seen.select("host", "slot", "page").distinct().groupBy("host", "slot").agg(F.count("*").alias("having"))
    same = seen.groupBy("host", "slot", "text").agg(F.count("*").alias("same")).where(F.col("same") >= _SHARED_PAGES)
    return same.join(having, ["host", "slot"]).where("same * 10 >= having * 9").groupBy("host").agg(F.collect_list("text").alias("shared"))


def extract_text(pages: DataFrame, page_id: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of each page: ``page_id, url, text``, a row for each input row.

    A missing or empty page has an empty text.  Pages without an address share a wrapper.
    Repeated rows give repeated results.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    chosen = materialize(infer_wrappers(rows.select("host", "html")))
    shared = materialize(shared_texts(rows.select("host", "html").join(chosen, "host", "left")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for slots, common in zip(_slots_of(batch), batch["shared"].to_pylist(), strict=True):
                texts.append("\n\n".join(without_template(slots, set(common)) if common else [text for _, text, _ in slots]))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    known = rows.join(chosen.join(shared, "host", "left"), "host", "left").select("id", "url", *_KNOWN, "shared")
    return known.mapInArrow(run, f"id {kind}, url string, text string").withColumnRenamed("id", page_id)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))

"""Corpus operators against plain Python on small, odd tables.  All texts are made up."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter
from difflib import SequenceMatcher

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import different_documents
from fleetlake.llm.decontamination import contained_items
from fleetlake.llm.html_extraction import extract_text, matching_runs, merge_wrappers, page_markup
from fleetlake.llm.language import fit_likelihoods, identify
from fleetlake.llm.ngram_join import similar_documents
from fleetlake.llm.packing import pack_documents, plan_sequences
from fleetlake.llm.personal_data import find_personal_data, fit_labelers
from fleetlake.llm.quality import keep_good, measure
from fleetlake.llm.secrets import redact_secrets, scan_secrets
from fleetlake.llm.token_store import PerfectHash, Shard, read_store, write_store
from fleetlake.llm.tokens import default_vocabulary
from fleetlake.llm.toxicity import TOXIC_FROM, fit_chain, score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, count int"
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


def _texts() -> list[str | None]:
    random.seed(5)
    vocabulary = [f"{a}{b}" for a in "kmnrst" for b in ("al", "en", "ir", "os", "ut")]
    base = [random.choice(vocabulary) for _ in range(120)]
    near = []
    for i in range(12):
        words = list(base)
        words[i * 9] = "changed"
        near.append(" ".join(words))
    other = [" ".join(random.choice(vocabulary) for _ in range(n)) for n in (3, 5, 6, 40, 9000)]
    return [None, "", " \n\t ", "one", "One", *near, near[0].upper(), *other, other[3] + " " + " ".join(base[:60])]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", None, "k", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equals_all_pairs(docs):
    sets = {i: _shingles(t) for i, t in enumerate(_texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = similar_documents(docs).collect()
    assert len(rows) == len(sets) + 1
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in rows)
    assert similar_documents(docs.limit(0)).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    # Made-up texts; ids are repeated or missing.
    one, two, three = ("one two three four five six", "red green blue black white grey", "do re mi fa so la")
    rows = [(1, one), (1, one), (1, two), (2, one), (None, three), (None, three)]
    kept = different_documents(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(three, None), (one, 1), (two, 1)]


def test_quality_counts_and_kept_columns(docs):
    rows = measure(docs).select("doc.doc_id", "measures.*").collect()
    for r in rows:
        words = (_texts()[r.doc_id] or "").split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()}.isdisjoint(range(5))


def test_a_large_source_of_junk_does_not_set_its_own_limits(spark):
    # Made-up texts; those of junk have three signs to a word.
    rng = random.Random(4)
    text = lambda sign: " ".join(rng.choice("kmnrst") + rng.choice(["alen", "iros", "utem"]) + sign for _ in range(40))
    rows = [(i, text("###" if i % 5 < 2 else ""), "en", "large") for i in range(400)]
    rows += [(400 + i, text(""), "en", f"small{i % 4}") for i in range(80)]
    kept = {r.doc_id for r in keep_good(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert not {i for i in range(400) if i % 5 < 2} & kept
    assert len(kept) > 300


def test_contained_items_equals_brute_force(spark, docs):
    items = {1: _texts()[5], 2: " ".join(_texts()[5].split()[:60]), 3: None, 4: "too short"}
    found = contained_items(docs, spark.createDataFrame(list(items.items()), "item_id int, text string"))
    long = lambda text: {s for s in _shingles(text) if len(s) == 5}
    want = {(d, i) for d, t in enumerate(_texts()) for i, item in items.items() if long(item) and len(long(t) & long(item)) * 100 >= 80 * len(long(item))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_secrets_of_one_owner_are_redacted_and_examples_stay(spark):
    # Invented credentials.
    own, copied = "0123456789abcdef0123456789abcdef", "fedcba9876543210fedcba9876543210"
    rows = [(1, f'é token = "{own}" end', "a"), *[(i, f"password: {copied}", f"s{i}") for i in range(2, 7)], (8, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    spans = {r.doc.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in scan_secrets(docs).collect()}
    assert spans[1] == [("assign", 2, 43), ("hex", 11, 43)] and spans[8] == []
    texts = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert texts[1] == 'é token = "[secret]" end' and copied in texts[3] and texts[8] is None


def test_personal_data_votes(spark):
    # Invented people's data; the second card number has a wrong last digit.
    text = "é ann@mail.example.com or 10.0.0.1, card 4111 1111 1111 1111 not 4111111111111112, +1 (212) 555-0100 and 999.1.1.1"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "7" * 30_000)], "doc_id int, text string")
    found = {r.doc.doc_id: [text[s.start : s.end] for s in r.found] for r in find_personal_data(docs).collect()}
    assert found == {1: ["ann@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (212) 555-0100"], 2: [], 3: []}
    chances = fit_labelers({("phone", (True, True, True)): 80, ("phone", (False, False, False)): 50, ("phone", (False, True, True)): 5})
    assert chances["phone", (True, True, True)] > 0.9 > 0.1 > chances["phone", (False, False, False)]


def test_disguised_addresses_are_personal_data(spark):
    # Invented addresses.
    rows = [(i, f"please write to ann{i}@mail.example.com for more") for i in range(200)]
    rows += [(200 + i, f"please write to bob{i} [at] mail [dot] com for more") for i in range(5)]
    found = {r.doc.doc_id: len(r.found) for r in find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == dict.fromkeys(range(205), 1)


def test_packing_loses_nothing_and_leaves_no_gaps(docs):
    rows = sorted(pack_documents(docs).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = Counter()
    for r in rows:
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 2048
    encode = Tokenizer.from_file(default_vocabulary()).encode
    want = sum(len(encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(at.values()) == want and len(at) <= -(-want // 2048) + 1
    plan = plan_sequences({700: 9, 1300: 5, 48: 3, 2048: 2})
    assert sum((Counter({k: n * v for k, v in Counter(lengths).items()}) for n, lengths in plan), Counter()) == {700: 9, 1300: 5, 48: 3, 2048: 2}


def test_token_store_round_trip(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/store"
    write_store(docs, folder)
    encode = Tokenizer.from_file(default_vocabulary()).encode
    want = {i: np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, t in enumerate(_texts())}
    rows = sorted(read_store(spark, folder).collect(), key=lambda r: r.start)
    assert len(rows) == len(want) + 1 and all(zlib.crc32(r.ids) == zlib.crc32(want[r.key]) for r in rows)
    assert [r.key for r in rows] == sorted(r.key for r in rows)
    shard = spark.read.parquet(f"{folder}/shards").orderBy("first_key").first()
    assert Shard(folder, shard.shard).get(shard.first_key) == want[shard.first_key]
    assert Shard(folder, shard.shard).get(10**12) is None
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(PerfectHash.build(np.unique(keys))(np.unique(keys))) == list(range(len(np.unique(keys))))


def test_page_text_without_menus(spark):
    page = "<html><body><nav><ul><li>Home</li></ul></nav>{}<div class='comments'><p>First!</p></div></div><footer>(c)</footer></body>"
    body = "<div class='post'><h1>On&nbsp;kites</h1><p>They fly\n <b>high</b> &amp; far.<p>Often.</p>"
    rows = [(1, "http://h.example/1", page.format(body)), (2, "http://h.example/2", page.format(body + "<p>More text here.</p>")), (3, None, None)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert texts == {1: "On kites\n\nThey fly high & far.\n\nOften.", 2: "On kites\n\nThey fly high & far.\n\nOften.\n\nMore text here.", 3: ""}
    one, two = (page_markup(p)[0] for p in ("<div><p>a</p></div>", "<div><p>a</p><ul><li>b</li><li>c</li></ul></div>"))
    assert any(token[0] == "(?" for token in merge_wrappers(one, two))


def _page_texts(spark, pages):
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}


def test_icons_without_content_hide_no_text(spark):
    pages = [(1, "http://h.example/1", "<body><article><svg class='i'/><p>One.</p><svg><path d=''/></svg><p>Two.</p></article></body>")]
    assert _page_texts(spark, pages) == {1: "One.\n\nTwo."}


def test_class_names_do_not_hide_the_article(spark):
    article = "<article class='post no-comments'><p>They fly high.</p><div class='comments'>First!</div></article>"
    pages = [(1, "http://a.example/1", f"<body class='single has-sidebar'>{article}</body>")]
    pages += [(2, "http://b.example/1", "<body><div class='page with-sidebar'><div class='text'><p>They fly high and far.</p></div><div class='sidebar'>Ad</div></div></body>")]
    assert _page_texts(spark, pages) == {1: "They fly high.", 2: "They fly high and far."}


def test_lead_outside_of_the_longest_part_stays(spark):
    page = "<body><div class='content'><h1>Kites</h1><p>A lead.</p><div class='text'><p>{}</p></div></div></body>"
    assert _page_texts(spark, [(1, "http://h.example/1", page.format("They fly. " * 20))])[1].startswith("Kites\n\nA lead.\n\nThey fly.")


def test_parts_that_all_pages_of_a_host_share_are_left_out(spark):
    page = "<body><article><h1>Title {0}</h1><div class='x1'>Read by thousands.</div><p>Text {0}.</p>{1}<div class='x2'><h3>Us</h3><p>Write to us.</p></div></article></body>"
    pages = [(i, f"http://h.example/{i}", page.format(i, f"<p>More {i}.</p>" * (i % 3))) for i in range(9)]
    copies = [(i, f"http://copies.example/{i}", page.format(0, "")) for i in range(10, 15)]
    texts = _page_texts(spark, pages + copies)
    assert all(texts[i] == "\n\n".join([f"Title {i}", f"Text {i}.", *[f"More {i}."] * (i % 3)]) for i in range(9))
    assert texts[10] == "Title 0\n\nRead by thousands.\n\nText 0.\n\nUs\n\nWrite to us."


@pytest.mark.parametrize("count", [2, 60])
def test_recurring_headings_and_phrases_belong_to_the_article(spark, count):
    page = "<body><article><h1>Cake {0}</h1><div><h2>Ingredients</h2></div><ul><li>{0} eggs</li><li>Salt</li></ul><h2>Method</h2><p>Stir {0} times.</p><p>Serve warm.</p></article></body>"
    texts = _page_texts(spark, [(i, f"http://cakes.example/{i}", page.format(i)) for i in range(count)])
    assert all(texts[i] == f"Cake {i}\n\nIngredients\n\n{i} eggs\n\nSalt\n\nMethod\n\nStir {i} times.\n\nServe warm." for i in range(count))


@pytest.mark.parametrize("kinds", [2, 12])
@pytest.mark.parametrize("length", [0, 1, 5, 40, 1500])
def test_short_and_long_markups_are_aligned_alike(length, kinds):
    rng = random.Random(7)
    one, other = ([rng.randrange(kinds) for _ in range(length)] for _ in range(2))
    other[length // 4 : length // 2] = one[length // 3 : length // 2]
    places = lambda runs: [(at + n, to + n) for at, to, size in runs for n in range(size)]
    assert places(matching_runs(one, other)) == places(SequenceMatcher(None, one, other, autojunk=False).get_matching_blocks())


def test_large_pages_of_varied_markup_are_aligned_in_seconds():
    # Made-up pages of about a megabyte each.
    rng = random.Random(6)
    blocks = ["<p>a</p>", "<ul><li>b</li></ul>", "<h2>d</h2>", "<div class='{0}'><p>e</p></div>", "<table><tr><td>g</td></tr></table>"]
    one, two = (page_markup("".join(rng.choice(blocks).format(rng.randrange(500)) for _ in range(45_000)))[0] for _ in range(2))
    begun = time.perf_counter()
    merge_wrappers(one, two)
    assert time.perf_counter() - begun < 30


def test_toxicity_on_held_out_documents(spark):
    # Made-up texts; "vile" words stand for abuse and are often followed by signs.
    rng = random.Random(3)
    plain = [f"{a}{b}" for a in "kmnrst" for b in ("al", "en", "ir", "os", "ut")]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = words[rng.randrange(60)] = f"vilest{rng.choice('abcdef')}{rng.choice(['', '!', '%%', '.'])}"
        rows.append((i, " ".join(words), int(i % 8 == 0), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (400, None, None, None), (401, "", 0, None)], "doc_id int, text string, junk int, toxic int")
    chain = fit_chain(table.select("doc_id", "text"), table.where("doc_id < 200").drop("text"), ["junk", "toxic"])
    scored = {r.doc_id: r.p_toxic for r in score_toxicity(table, chain, ["junk", "toxic"]).collect()}
    assert len(scored) == 402 and scored[400] == scored[401] < TOXIC_FROM
    assert sum((scored[i] >= TOXIC_FROM) == (i % 4 == 0) for i in range(200, 400)) >= 190


def test_language_from_text_declaration_and_host(spark):
    # Made-up sentences in two languages.
    english, german = "the weather is fine and the birds are singing", "das wetter ist heute gut und die kinder spielen"
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), (english, None)], "text string, lang string")
    rows = [(i, text, None, "org", host) for i, (text, host) in enumerate([(english, "a.org"), (german, "b.org")] * 30)]
    rows += [(60, None, None, "org", "a.org"), (61, "", None, "org", "b.org"), (62, german, "de", None, None), (63, None, None, None, None)]
    table = spark.createDataFrame(rows, "id int, text string, declared string, suffix string, host string")
    found = {r.id: r.language for r in identify(table, *fit_likelihoods(labelled)).collect()}
    assert len(found) == 64 and {found[i] for i in range(0, 60, 2)} == {"en"} and {found[i] for i in range(1, 60, 2)} == {"de"}
    assert (found[60], found[61], found[62]) == ("en", "de", "de")


def test_nothing_is_known_without_labels(spark):
    texts = spark.createDataFrame([(1, "some text", None, "org", "a.org"), (2, None, "en", None, None)], "id int, text string, declared string, suffix string, host string")
    unlabelled = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert [(r.id, r.language) for r in identify(texts, *fit_likelihoods(unlabelled)).orderBy("id").collect()] == [(1, None), (2, None)]
    docs = texts.select(F.col("id").alias("doc_id"), "text")
    chain = fit_chain(docs, spark.createDataFrame([], "doc_id int, toxic int"), ["toxic"])
    assert [tuple(r) for r in score_toxicity(docs, chain, ["toxic"]).orderBy("doc_id").collect()] == [(1, None), (2, None)]
    assert score_toxicity(docs.limit(0), chain, ["toxic"]).collect() == []


def test_rare_languages_are_found_beside_many_copies(spark):
    # Made-up sentences; one of them has many copies.
    english, german = "the weather is fine and the birds are singing", "das wetter ist heute gut und die kinder spielen"
    rows = [(english, "en")] * 300 + [(f"{english} number {'abcdefghij'[i % 10] * (i // 10 + 1)}", "en") for i in range(200)] + [(german, "de")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    langs, likelihoods = fit_likelihoods(labelled, "text", "lang", 20)
    assert langs == ["de", "en"]
    once = fit_likelihoods(labelled.distinct(), "text", "lang", 20)[1]
    assert np.allclose(likelihoods, once)


def test_wrappers_stay_flat_over_many_pages():
    # Made-up pages that differ in which blocks they have and how often.
    rng = random.Random(8)
    blocks = ["<p>a</p>", "<ul><li>b</li><li>c</li></ul>", "<h2>d</h2>", "<div><p>e</p><p>f</p></div>", "<table><tr><td>g</td></tr></table>"]
    wrapper = ()
    for _ in range(300):
        wrapper = merge_wrappers(wrapper, page_markup("".join(rng.choice(blocks) * rng.randint(1, 3) for _ in range(rng.randint(1, 12))))[0])
    depth = lambda token: 1 + max(map(depth, token)) if isinstance(token, tuple) else 0
    assert depth(wrapper) < 12 and len(wrapper) < 2000

"""Personal data in documents.

Labelers vote on each span and their reliability is estimated.  The chances that follow are
the labels on which a classifier of the span and the words around it is trained.
"""

from __future__ import annotations

from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.expressions import bind, listed, spans
from fleetlake.llm.storage import materialize

KINDS = ["email", "ip", "card", "phone"]

# A match starts where its run of characters does, or right after the last match.  That and
# the possessive quantifiers keep the search linear in very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Forms that are personal data only if the other labelers say so.
HIDDEN_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++"
LOCAL_PHONE = r"(?<![0-9+.)-])(?<!\+[0-9] )(?<!\+[0-9][0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_CONTEXT_CHARS = 40
#: Words near personal data, in English, German, French and Spanish.
_CUES = {
    "email": r"(?i)e-?mail|contact|write to|kontakt|schreib|courriel|correo",
    "ip": r"(?i)\bip\b|address|server|host|login|adresse|direcci",
    "card": r"(?i)card|visa|credit|payment|karte|zahlung|carte|tarjeta",
    "phone": r"(?i)phone|\btel|call|mobile|\bfax|telefon|anruf|appel|llam",
}
#: Public top-level domains, first digits of card issuers, and address ranges that are nobody's own.
_DOMAINS = r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|at|ch|it|nl|be|mx|ar|us|ca)$"
_ISSUERS = r"^[3-6]"
_RESERVED = r"^0*(?:0|10|127|22[4-9]|2[3-5][0-9])\.|^192\.168\.|^169\.254\."

_FOUND = "array<struct<rank:int,start:int,kind:string,end:int,strict:boolean,listed:boolean,cued:boolean,features:array<int>>>"
_LABELERS = ["strict", "listed", "cued"]
#: Features of a span are dealt into so many numbers.
_FEATURES = 512


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the last digit of a card number fits the others."""
    digits = F.reverse(_digits(value))
    digit = lambda i: F.substr(digits, i + 1, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, digit(i)).otherwise((digit(i) * 2) % 10 + F.floor(digit(i) / 5).cast("int"))
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + doubled(i))
    return total % 10 == 0


def _plain(value: Column) -> Column:
    """An email address with its signs in place of the words for them."""
    return F.regexp_replace(F.regexp_replace(value, r" ?[\[(]at[\])] ?", "@"), r" ?[\[(]dot[\])] ?", ".")


def _features(kind: str, value: Column, before: Column, after: Column, in_list: Column, cued: Column) -> Column:
    """Numbers of what a classifier knows of a span: its votes, its form, and the words around it."""
    form = F.substring_index(value, ".", -1) if kind == "email" else F.length(_digits(value)).cast("string")
    known = F.array(F.lit("kind"), F.concat(F.lit("form "), F.lower(form)), F.concat(F.lit("listed "), in_list.cast("string")), F.concat(F.lit("cued "), cued.cast("string")))
    near = F.filter(F.split(F.lower(F.concat_ws(" ", before, after)), r"[^\p{L}]+"), lambda word: word != "")
    return F.array_distinct(F.transform(F.concat(known, near), lambda x: F.pmod(F.xxhash64(F.lit(kind), x), F.lit(_FEATURES)).cast("int")))


def _found(text: Column) -> Column:
    """Candidate spans by kind and start, with the votes of the labelers."""

    def vote(kind: str, matches: Column, strict: bool, known: Column | None = None) -> Column:
        def row(s: Column) -> Column:
            near = F.substring(text, F.greatest(s["start"] - _CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(_CONTEXT_CHARS)))
            after = F.substring(text, s["end"] + 1, F.lit(_CONTEXT_CHARS // 2))
            value = _plain(s["value"]) if kind == "email" else s["value"]
            cued = near.rlike(_CUES[kind])
            in_list = {"email": value.rlike(_DOMAINS), "ip": ~value.rlike(_RESERVED), "card": value.rlike(_ISSUERS), "phone": _digits(value).rlike("^[1-9]")}[kind]
            return F.struct(F.lit(KINDS.index(kind)).alias("rank"), s["start"], F.lit(kind).alias("kind"), s["end"], F.lit(strict).alias("strict"), in_list.alias("listed"), cued.alias("cued"), _features(kind, value, near, after, in_list, cued))

        return F.transform(matches, row).cast(_FOUND)

    length = lambda s: F.length(_digits(s["value"]))
    ip = F.filter(spans(text, IP), lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    card = F.filter(spans(text, CARD), lambda s: F.when(length(s).between(16, 19), _luhn(s["value"])).otherwise(F.lit(False)))
    phone = F.filter(spans(text, PHONE), lambda s: length(s).between(8, 15))
    return F.array_sort(F.concat(
        vote("email", spans(text, EMAIL), True), vote("ip", ip, True), vote("card", card, True), vote("phone", phone, True),
        vote("email", spans(text, HIDDEN_EMAIL), False), vote("phone", spans(text, LOCAL_PHONE), False),
    ))


def fit_labelers(patterns: dict[tuple[str, tuple[bool, ...]], int], rounds: int = 50) -> dict[tuple[str, tuple[bool, ...]], float]:
    """For each kind and pattern of votes, the chance that the span is personal data.

    Expectation-maximisation: from the labelers' reliabilities follow the chances of each
    pattern, and from those the reliabilities, as rates of votes for true and false spans.
    The first vote tells whether a span is well-formed.  Such spans and others have shares
    of true ones of their own, so that rare forms aren't held to be false for being rare.
    A few imagined votes of fair labelers keep rates from 0 and 1.
    """
    chances = {}
    for kind in {k for k, _ in patterns}:
        votes = {v: n for (k, v), n in patterns.items() if k == kind}
        size = len(next(iter(votes)))
        yes, no, share = [0.8] * (size - 1), [0.3] * (size - 1), {True: 0.95, False: 0.5}

        def chance(vote: tuple[bool, ...]) -> float:
            prior = share[vote[0]]
            odds = log(prior / (1 - prior)) + sum(log(y / n) if v else log((1 - y) / (1 - n)) for v, y, n in zip(vote[1:], yes, no, strict=True))
            return 1 / (1 + exp(-max(-500.0, min(500.0, odds))))

        for _ in range(rounds):
            weight = {v: n * chance(v) for v, n in votes.items()}
            true, all_ = sum(weight.values()), sum(votes.values())
            before = [*yes, *no, *share.values()]
            yes = [(sum(w for v, w in weight.items() if v[i]) + 8) / (true + 10) for i in range(1, size)]
            no = [(sum(votes[v] - w for v, w in weight.items() if v[i]) + 3) / (all_ - true + 10) for i in range(1, size)]
            for form, usual in ((True, 0.95), (False, 0.5)):
                share[form] = (sum(w for v, w in weight.items() if v[0] == form) + 10 * usual) / (sum(n for v, n in votes.items() if v[0] == form) + 10)
            if max(abs(a - b) for a, b in zip([*yes, *no, *share.values()], before, strict=True)) < 1e-9:
                break
        every = [tuple(bool(i >> k & 1) for k in range(size)) for i in range(2**size)]
        chances |= {(kind, v): chance(v) for v in every}
    return chances


def fit_classifier(found: DataFrame, chances: dict[tuple[str, tuple[bool, ...]], float]) -> tuple[float, list[float]]:
    """Intercept and weights of a logistic regression of all spans ``s``, with the estimated chances as labels."""
    key = lambda kind, votes: F.concat_ws(" ", kind, *[vote.cast("string") for vote in votes])
    known = F.create_map(*[x for (kind, votes), chance in chances.items() for x in (key(F.lit(kind), map(F.lit, votes)), F.lit(chance))])
    chance = known[key(F.col("s.kind"), [F.col(f"s.{name}") for name in _LABELERS])]
    vector = F.transform(F.sequence(F.lit(0), F.lit(_FEATURES - 1)), lambda i: F.array_contains("s.features", i).cast("double"))
    # A span counts as true by its chance, and as false by the rest.
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), chance.alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - chance).alias("weight"))))
    rows = found.select("s", both.alias("as")).select(array_to_vector(vector).alias("features"), "as.label", "as.weight")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(rows)
    return float(model.intercept), [float(x) for x in model.coefficients.toArray()]


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` as ``doc`` (the columns in ``keep``, or all), with ``found`` spans.

    Spans have ``kind, start, end``, in code points with the end exclusive, by kind and
    start.  Well-formed addresses, card numbers and phone numbers always count; disguised
    or incomplete ones do if the trained classifier gives them at least even chances and
    they don't overlap a well-formed one.  A missing text has none.  Repeated rows give
    repeated results; an empty table gives an empty one.
    """
    def apart(found: Column) -> Column:
        strict = F.filter(found, lambda s: s["strict"])
        return F.filter(found, lambda s: s["strict"] | ~F.exists(strict, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))

    rows = materialize(docs.select(F.struct(*(keep or docs.columns)).alias("doc"), bind(_found(F.coalesce(F.col(text_col), F.lit(""))), apart).alias("found")))
    spans_found = rows.select(F.explode("found").alias("s"))
    # Four kinds and eight patterns of votes: at most 32 rows.
    counts = spans_found.groupBy("s.kind", *[f"s.{name}" for name in _LABELERS]).count().collect()
    likely = lambda s: F.lit(False)
    if not all(r["strict"] for r in counts):
        chances = fit_labelers({(r["kind"], tuple(r[name] for name in _LABELERS)): r["count"] for r in counts})
        intercept, weights = fit_classifier(spans_found, chances)
        weight = F.array(*map(F.lit, weights))
        likely = lambda s: F.aggregate(s["features"], F.lit(intercept), lambda total, i: total + F.get(weight, i)) >= 0
    return rows.select("doc", F.transform(F.filter("found", lambda s: s["strict"] | likely(s)), lambda s: s.dropFields("features")).alias("found"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
    base = F.filter("found", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc.doc_id", *[count(kind) for kind in KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))

"""Secrets in documents, told apart from published examples by who else holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.expressions import listed, spans
from fleetlake.llm.storage import materialize

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Keys without a telling name or prefix: long, with digits and letters of both cases.
BARE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[A-Z0-9+/_=-]*+[a-z])(?=[a-z0-9+/_=-]*+[A-Z])[A-Za-z0-9+/_=-]{24,}+"
)
KINDS = ["assign", "access", "hex", "bare"]

#: A value held by this many owners, in this many repositories, is a copied example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 3

_FOUND = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _found(text: Column) -> Column:
    """All candidate spans of a text, by start and then kind."""

    def of(kind: str, matches: Column) -> Column:
        row = lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), s["end"], s["value"])
        return F.transform(matches, row).cast(_FOUND)

    assigned = F.filter(spans(text, ASSIGN, value_group=2), lambda s: F.length(s["value"]) >= 12)
    return F.array_sort(F.concat(of("assign", assigned), of("access", spans(text, ACCESS)), of("hex", spans(text, HEX)), of("bare", spans(text, BARE))))


def ownership(found: DataFrame) -> DataFrame:
    """How many owners and repositories hold each candidate value, by its hash.

    ``found`` has ``repository, owner, found``.  Equal values of one owner and repository
    count once before anything is shuffled, so a value copied everywhere stays cheap.
    """
    held = found.select("repository", "owner", F.explode(F.array_distinct(F.transform("found", lambda s: F.xxhash64(s["value"])))).alias("value_hash"))
    return held.distinct().groupBy("value_hash").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))


def scan_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its secrets.

    ``doc`` holds the columns named in ``keep``, or all.

    Adds ``found`` (``kind, start, end, value``; places in code points, the end exclusive)
    and ``live_values``: those values that a few owners alone hold.  Values that
    many owners and repositories share are examples copied from somewhere.  Named, prefixed
    and hexadecimal candidates are always listed; other key-like words only if live.
    A missing text has no secrets.  Repeated rows give repeated results; a missing owner
    or repository counts as none.  An empty table gives an empty result.
    """
    holder = F.struct(F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner")).alias("holder")
    found = _found(F.coalesce(F.col(text_col), F.lit(""))).alias("found")
    rows = materialize(docs.select(F.struct(*(keep or docs.columns)).alias("doc"), holder, found, F.monotonically_increasing_id().alias("row")))
    some = rows.where(F.size("found") > 0)
    held = ownership(some.select("holder.*", "found"))
    examples = held.where((F.col("owners") >= EXAMPLE_OWNERS) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)).select("value_hash")
    each = some.select("row", F.explode("found.value").alias("value")).distinct().withColumn("value_hash", F.xxhash64("value"))
    live = each.join(examples, "value_hash", "left_anti").groupBy("row").agg(F.sort_array(F.collect_set("value")).alias("live"))
    values = F.coalesce("live", F.array().cast("array<string>"))
    listed_ = F.filter("found", lambda s: (s["kind"] != "bare") | F.array_contains(F.col("live_values"), s["value"]))
    return rows.join(live, "row", "left").select("doc", "found", values.alias("live_values")).select("doc", listed_.alias("found"), "live_values")


def redact_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source", mark: str = "[secret]") -> DataFrame:
    """``docs`` with live secrets in the text replaced by ``mark``; examples stay.

    Rows without candidates go through untouched and unshuffled.
    """
    candidate = F.coalesce(F.col(text_col).rlike("|".join((ASSIGN, ACCESS, HEX, BARE))), F.lit(False))
    scanned = scan_secrets(docs.where(candidate), text_col, repository_col, owner_col)
    longest_first = F.reverse(F.array_sort(F.transform("live_values", lambda v: F.struct(F.length(v).alias("length"), v.alias("value")))))
    clean = F.aggregate(longest_first, F.col("doc")[text_col], lambda text, v: F.replace(text, v["value"], F.lit(mark)))
    changed = scanned.select(*[(clean if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns])
    return docs.where(~candidate).unionByName(changed)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of secrets in every document, and how many of them look live."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scanned = scan_secrets(docs, keep=["doc_id"])
    base = F.filter("found", lambda s: s["kind"] != "bare")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return scanned.select(
        "doc.doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size("live_values").alias("n_live_values"),
    )

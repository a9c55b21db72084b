"""Quality rules for documents, with limits learnt for each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.expressions import bind, runs, words
from fleetlake.llm.storage import materialize

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Shares and means that a document is judged by, with the least distance from its
#: group's middle that can count as unusual.  The distance keeps uniform groups, in
#: which every quantile is the same, from rejecting harmless variation.
MARGINS = {"symbols_per_word": 0.3, "chars_per_word": 3.0, "same_word_twice": 0.25, "repeated_lines": 0.5}
#: Quartile distances beyond the quartile that a document may lie.
REACH = 6.0
#: Documents of a source at which its own limits weigh as much as those of its language.
EVEN_WEIGHT = 200
#: Evenly spaced quantiles that stand for a source where all sources weigh alike.
_RANKS = [(i + 0.5) / 64 for i in range(64)]


def _repeated_words(tokens: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        def repeats(ordered: Column) -> Column:
            same = lambda s, j: (s["hash"] == F.get(ordered, j - 1)["hash"]) | (s["hash"] == F.get(ordered, j + 1)["hash"])
            return F.array_sort(F.transform(F.filter(ordered, lambda s, j: F.coalesce(same(s, j), F.lit(False))), lambda s: s["at"]))

        def total(places: Column) -> Column:
            step = lambda at, j: F.coalesce(F.least(F.get(places, j + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)).cast("bigint")
            return F.aggregate(F.transform(places, step), F.lit(0).cast("bigint"), lambda a, b: a + b)

        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), bind(bind(ordered, repeats), total)).otherwise(F.lit(0).cast("bigint"))

    return bind(runs(tokens, WINDOW), covered)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its counts in ``measures``."""
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    split = docs.select(F.struct("*").alias("doc")).select("doc", words(text).alias("words"), F.when(F.contains(text, F.lit("\n")), lines).alias("lines"))
    twice = F.size(F.filter("words", lambda word, i: F.coalesce(word == F.get("words", i - 1), F.lit(False))))
    return split.select(
        "doc",
        F.struct(
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("bigint").alias("n_dup_lines"),
            _repeated_words(F.col("words")).alias("n_repeat_words"),
            F.coalesce(F.size("lines"), F.lit(1)).alias("n_lines"),
            twice.alias("n_twice"),
        ).alias("measures"),
    )


def measured_once(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``measure`` written to a table, with ``base_failed``; ``doc`` holds the columns in ``keep``, or all.

    The counts are used many times below, and Spark would count anew for each use.
    """
    counted = measure(docs, text_col)
    if keep:
        counted = counted.select(F.struct(*[f"doc.{name}" for name in keep]).alias("doc"), "measures")
    failed = f"measures.n_words < {MIN_WORDS} or 100 * measures.n_repeat_words > {MAX_REPEATED_PERCENT} * measures.n_words"
    return materialize(counted).withColumn("base_failed", F.expr(failed))


def _share(name: str) -> Column:
    m = lambda column: F.col(f"measures.{column}").cast("double")
    return {
        "symbols_per_word": m("n_symbols") / F.greatest(m("n_words"), F.lit(1.0)),
        "chars_per_word": m("word_chars") / F.greatest(m("n_words"), F.lit(1.0)),
        "same_word_twice": m("n_twice") / F.greatest(m("n_words"), F.lit(1.0)),
        "repeated_lines": m("n_dup_lines") / F.greatest(m("n_lines"), F.lit(1.0)),
    }[name]


def learn_limits(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The limits of each language and source, from quantile sketches of all its documents.

    Sketches are built where the rows lie and merged, so a source of any size costs one
    small sketch for each task.  A source's sketches merge again into its language's.
    The more documents a source has, the more its own limits count beside its language's.

    Every source is also held to the limits of its language with all sources weighing alike.
    Else a large source that is mostly junk would set the limits that it is judged by.
    """
    passed = measured.where("not base_failed").select(
        F.col(f"doc.{lang_col}").alias("lang"), F.col(f"doc.{source_col}").alias("source"), *[_share(name).alias(name) for name in MARGINS]
    )
    own = materialize(passed.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in MARGINS]))
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MARGINS])
    ranks = F.array(*map(F.lit, _RANKS))
    quantiles = own.select("lang", F.explode(F.arrays_zip(*[F.kll_sketch_get_quantile_double(name, ranks).alias(name) for name in MARGINS])).alias("at"))
    alike = quantiles.groupBy("lang").agg(*[F.kll_sketch_agg_double(f"at.{name}").alias(f"alike_{name}") for name in MARGINS])
    both = own.alias("own").join(whole.alias("whole"), F.expr("own.lang <=> whole.lang")).join(alike.alias("alike"), F.expr("own.lang <=> alike.lang"))

    def usual(sketch: Column, name: str) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75))
        reach = F.greatest((high - low) * REACH, F.lit(MARGINS[name]))
        return low - reach, high + reach

    own_weight = F.col("n") / (F.col("n") + EVEN_WEIGHT)

    def limits(name: str) -> Column:
        sides = zip(usual(F.col(name), name), usual(F.col(f"all_{name}"), name), strict=True)
        low, high = (of_source * own_weight + of_lang * (1 - own_weight) for of_source, of_lang in sides)
        alike_low, alike_high = usual(F.col(f"alike_{name}"), name)
        return F.struct(F.greatest(low, alike_low).alias("low"), F.least(high, alike_high).alias("high")).alias(name)

    return both.select(F.col("own.lang").alias("limit_lang"), F.col("own.source").alias("limit_source"), F.struct(*[limits(name) for name in MARGINS]).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``measured`` with ``kept``: whether a document passes the fixed rules and its group's limits."""
    usual = F.lit(True)
    for name in MARGINS:
        usual = usual & _share(name).between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high"))
    same = F.col(f"doc.{lang_col}").eqNullSafe(F.col("limit_lang")) & F.col(f"doc.{source_col}").eqNullSafe(F.col("limit_source"))
    return measured.join(limits, same, "left").select("doc", "measures", "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns.

    Missing and wordless texts fail.  A missing language or source is a group of its own.
    Repeated rows are judged alike; an empty table stays empty.
    """
    measured = measured_once(docs, text_col)
    limits = materialize(learn_limits(measured, lang_col, source_col))
    return judge(measured, limits, lang_col, source_col).where("kept").select("doc.*")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    measured = measured_once(docs, keep=["doc_id", "lang", "source"])
    judged = judge(measured, materialize(learn_limits(measured)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc.doc_id", *[f"measures.{name}" for name in counts], "base_failed", "kept")

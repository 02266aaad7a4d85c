"""Quality rules whose cutoffs follow each language and source.

Documents are measured with column functions only. Shares of unwanted characters are
summarised in mergeable quantile sketches per language and source. A group's limit is drawn towards
that of its language, and a language's towards that of the corpus, the more the fewer
documents it has. A document is rejected when a share lies far above
what is usual in its group, or when a basic rule fails.

Nulls: a null text counts as one without words (rejected); null languages and sources
are groups of their own. An empty table gives an empty result. Repeated rows are judged
one by one. Extra columns are carried by ``accept`` and ignored by ``verdicts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import once, read, save

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"

#: Shares that are judged, with the quantile that still counts as usual. Good texts hardly have symbols, but some repeat lines.
SHARES = {"symbol_share": 0.85, "upper_share": 0.99, "dup_line_share": 0.99, "repeat_share": 0.99}
#: A share is far if it exceeds its quantile by so many times the distance from the median, and a little more.
DISTANCES, LEAST = 2.0, 0.01
#: Documents of the larger group that a group's limit is mixed with.
PRIOR = 100
SKETCH_K = 400

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each whole text; see the column list ``MEASURES`` and ``SHARES``.

    Three-word windows are compared by 64-bit hashes, sorted once per text, so very
    long texts take n log n steps.
    """
    kept = docs.columns
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE_CHARS))
    d = docs.withColumn("_text", trimmed)
    d = d.withColumn("_words", F.when(F.col("_text") == "", F.array().cast("array<string>"))
                     .otherwise(F.split("_text", SPACE)))
    d = d.withColumn("_lines", F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                                        lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != ""))
    d = d.withColumn("_joined", F.array_join("_words", ""))
    d = d.select(
        *kept, "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length("_joined").cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_joined", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("_joined", r"\P{Lu}+", "")).cast("long").alias("_upper"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    d = d.withColumn("_grams", F.when(F.size("_words") < 3, F.array().cast("array<bigint>")).otherwise(
        F.expr("transform(sequence(0, size(_words) - 3), "
               "i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)))")))
    d = d.withColumn("_sorted", F.when(
        F.size("_grams") > F.size(F.array_distinct("_grams")),
        F.expr("sort_array(transform(_grams, (g, i) -> struct(g as g, i as i)))")))
    d = d.withColumn("_found", F.expr(
        "sort_array(transform(filter(transform(_sorted, (s, j) -> struct(s.i as i, "
        "coalesce(s.g = get(_sorted, j - 1).g, false) or coalesce(s.g = get(_sorted, j + 1).g, false) as twice)), "
        "x -> x.twice), x -> x.i))"))
    covered = F.expr("aggregate(transform(_found, (p, j) -> least(3, coalesce(get(_found, j + 1), p + 3) - p)), "
                     "0, (a, x) -> a + x)")
    d = d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    d = once(d.withColumnRenamed("n_repeat_words", "_repeated"), F.col("_repeated").alias("n_repeat_words"))
    return d.select(*kept, *MEASURES,
                    share("n_symbols", "word_chars").alias("symbol_share"),
                    share("_upper", "word_chars").alias("upper_share"),
                    share("n_dup_lines", "_n_lines").alias("dup_line_share"),
                    share("n_repeat_words", "n_words").alias("repeat_share"))


def base_failed() -> Column:
    """Too short, or mostly repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def thresholds(measured: DataFrame) -> DataFrame:
    """One row per language and source with an upper limit for every share.

    Only documents that pass the basic rules are sketched. Sketches are built once per
    group and merged upwards, so the corpus is read a single time.
    """
    sound = measured.where(~base_failed())
    by_group = save(sound.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(F.col(s).cast("double"), F.lit(SKETCH_K)).alias(s) for s in SHARES]), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in SHARES]]
    by_lang = by_group.groupBy("lang").agg(*merged)
    overall = by_group.groupBy().agg(*merged)
    prefixed = lambda df, p: df.select(*[F.col(c).alias(p + c) for c in df.columns])
    joined = (measured.select("lang", "source").distinct().alias("all")
              .join(prefixed(by_group, "g_"), F.col("lang").eqNullSafe(F.col("g_lang"))
                    & F.col("source").eqNullSafe(F.col("g_source")), "left")
              .join(prefixed(by_lang, "l_"), F.col("lang").eqNullSafe(F.col("l_lang")), "left")
              .join(F.broadcast(prefixed(overall, "o_")), F.lit(True), "left"))  # one row

    def limit(share: str, upper: float) -> Column:
        def own(p: str) -> Column:
            q = lambda rank: F.kll_sketch_get_quantile_double(F.col(p + share), F.lit(rank))
            return q(upper) + DISTANCES * (q(upper) - q(0.5)) + LEAST

        mixed = lambda p, wider: F.coalesce((F.col(p + "n") * own(p) + PRIOR * wider) / (F.col(p + "n") + PRIOR), wider)
        return mixed("g_", mixed("l_", own("o_")))

    return save(joined.select("lang", "source", *[limit(s, x).alias("max_" + s) for s, x in SHARES.items()]), "thresholds")


def judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Join each document with its group's limits; adds ``base_failed`` and ``kept``."""
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                           *["max_" + s for s in SHARES])
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for s in SHARES:
        usual = usual & (F.coalesce(F.col(s) <= F.col("max_" + s), F.lit(True)))
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & usual).drop("_lang", "_source"))


def verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``."""
    measured = save(measure(docs.select("doc_id", "lang", "source", "text")).drop("text"), "measures")
    return judged(measured, thresholds(measured)).select(
        "doc_id", *MEASURES, "base_failed", "kept", *SHARES, *["max_" + s for s in SHARES])


def accept(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only.

    The limits come from a first pass that keeps numbers only; the second pass measures
    each text again beside its row, which costs less than shuffling all texts for a join.
    """
    plain = docs.select("lang", "source", "text")
    limits = thresholds(save(measure(plain).drop("text"), "measures"))
    boxed = docs.select(F.struct(*docs.columns).alias("_row"), "lang", "source", "text")
    return judged(measure(boxed), limits).where("kept").select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document in ``folder``."""
    return verdicts(read(spark, folder, "documents"))

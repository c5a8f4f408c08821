"""Quality rules: fixed limits, then divergence from the language's usual text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigtally.llm.textstats import CHARACTER_CLASSES, COMMON_WORDS, text_statistics
from sigtally.llm.work import stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A word distance is strange this many spreads above the median of its language and length.
SPREADS = 5
LEAST_COMPARED = 50


def judge_quality(
    docs: DataFrame,
    min_judged_words: int = 50,
    max_class_distance: tuple[float, float] = (0.12, 1.2),
    max_word_distance: tuple[float, float] = (0.20, 2.4),
) -> DataFrame:
    """Decide for each document whether it reads like text of its language.

    ``docs`` needs doc_id, text and lang.  Two histograms of each document,
    characters by class and occurrences of common words, are compared with
    those of all passing documents of the same language by Jensen-Shannon
    distance (base 2, 0 to 1).  A document is kept if it passes the fixed
    limits and neither distance is above its maximum, (a, b) standing for
    a + b / sqrt(words) because short texts stray further by chance.  The word
    distance must also be usual among the passing documents of the same language
    and similar length, if there are ``LEAST_COMPARED`` of them.  Documents
    of fewer than ``min_judged_words`` words are judged by the fixed limits alone.  A null text counts as empty and fails; a null
    language is a language of its own; repeated rows are judged alike."""
    counts = text_statistics(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")), ["doc_id", "lang"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = stored(counts.withColumn("base_failed", failed), "text-counts")
    usual = language_references(counts.where(~F.col("base_failed")))
    judged = counts.join(F.broadcast(usual), "lang", "left").select(
        *[c for c in counts.columns if c not in ("classes", "common")],
        jensen_shannon("classes", "usual_classes").alias("class_distance"),
        jensen_shannon("common", "usual_common").alias("word_distance"),
    )
    judged = stored(judged.withColumn("length_class", F.floor(F.log2(F.greatest("n_words", F.lit(1))))), "distances")
    judged = judged.join(F.broadcast(usual_word_distances(judged.where("NOT base_failed"))), ["lang", "length_class"], "left")
    limit = lambda a, b: F.lit(a) + F.lit(b) / F.sqrt("n_words")
    strange = (F.col("class_distance") > limit(*max_class_distance)) | (
        F.col("word_distance") > F.least(limit(*max_word_distance), "usual_limit")
    )
    return judged.withColumn(
        "kept", ~F.col("base_failed") & ((F.col("n_words") < min_judged_words) | ~F.coalesce(strange, F.lit(False)))
    ).drop("length_class", "usual_limit")


def usual_word_distances(judged: DataFrame) -> DataFrame:
    """The largest usual word distance by language and length class.

    The spread is taken below the median, where strange texts do not widen it."""
    low, middle = (F.get(F.percentile_approx("word_distance", [0.16, 0.5], 1000), F.lit(i)) for i in (0, 1))
    return (
        judged.groupBy("lang", "length_class")
        .agg((middle + SPREADS * (middle - low)).alias("usual_limit"), F.count("*").alias("n"))
        .where(F.col("n") >= LEAST_COMPARED)
        .drop("n")
    )


def language_references(counts: DataFrame) -> DataFrame:
    """Summed histograms per language, over all rows of ``counts``."""
    sizes = {"classes": 2 + len(CHARACTER_CLASSES), "common": 1 + len(COMMON_WORDS)}
    sums = [F.sum(F.get(F.col(c), F.lit(i))).alias(f"{c}_{i}") for c, n in sizes.items() for i in range(n)]
    arrays = [F.array(*[f"{c}_{i}" for i in range(n)]).alias(f"usual_{c}") for c, n in sizes.items()]
    return counts.groupBy("lang").agg(*sums).select("lang", *arrays)


def jensen_shannon(left: str, right: str) -> Column:
    """Jensen-Shannon distance of two count arrays of equal length."""
    total = lambda c: F.greatest(F.aggregate(F.col(c), F.lit(0).cast("long"), lambda a, x: a + x), F.lit(1))
    shares = lambda c: F.transform(F.col(c), lambda x: x / total(c))
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(shares(left), shares(right), lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))

"""Counts over whole texts, as column expressions that stay in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was with "
    "de la le et les des en un une que pour qui "
    "der die und von zu das mit sich den ist nicht ein "
    "el y los del se las por para con no es su"
).split()

# Disjoint character classes that are counted; white space follows from the
# length of the words, and letters in lower case make up nearly all of the rest.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"[0-9]", "stop": r"[.,;:'\"()-]", "symbol": SYMBOLS}


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_window_words(words: Column, hashes: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more.

    ``hashes`` are the window hashes by start.  Equal windows become
    neighbours in sorted (hash, start) order; the union of their spans is
    counted from the gaps between their starts."""
    order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.transform(
        F.array(order),
        lambda o: F.array_sort(
            F.transform(
                F.filter(
                    o,
                    lambda x, k: ((k > 0) & (F.get(o, k - 1)["h"] == x["h"])) | (F.get(o, k + 1)["h"] == x["h"]),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.transform(
        starts,
        lambda s: F.aggregate(
            s,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        ),
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.get(covered, F.lit(0)))


def text_statistics(docs: DataFrame, keep: list[str], windows: bool = True) -> DataFrame:
    """One row of counts per row of ``docs``; a null text counts as empty.

    ``keep`` names the columns of ``docs`` to carry.  Without ``windows``,
    n_repeat_words, the costliest count, is left out.  The counts are n_chars,
    n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words,
    n_distinct_words, classes (characters by class, then white space and the rest) and common
    (occurrences of each common word, other words last)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.col("_words")
    split = docs.select(*keep, text.alias("_text"), words_of(text).alias("_words"))
    hashes = F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    cut = split.select(
        *keep,
        "_text",
        "_words",
        hashes.alias("_hashes"),
        F.filter(words, lambda w: w.isin(COMMON_WORDS)).alias("_common"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"),
        F.array(*[F.regexp_count("_text", F.lit(p)) for p in CHARACTER_CLASSES.values()]).alias("_classes"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
    )
    seen = F.array(*[F.size("_common") - F.size(F.array_remove("_common", word)) for word in COMMON_WORDS])
    spaces = F.length("_text") - F.col("word_chars")
    rest = F.aggregate("_classes", F.col("word_chars"), lambda a, x: a - x)
    repeated = repeated_window_words(F.col("_words"), F.col("_hashes")).cast("long").alias("n_repeat_words")
    return cut.select(
        *keep,
        *([repeated] if windows else []),
        F.length("_text").cast("long").alias("n_chars"),
        F.size("_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.get("_classes", F.lit(list(CHARACTER_CLASSES).index("symbol"))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.concat("_classes", F.array(spaces, rest)).alias("classes"),
        F.concat(seen, F.array(F.size("_words") - F.size("_common"))).alias("common"),
    )

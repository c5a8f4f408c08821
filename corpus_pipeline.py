"""From raw documents to token ids: the stages of the training corpus.

``STAGES`` lists them in order.  Each takes the documents that the one before
kept and returns them in the same columns; the last adds their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigtally.llm.decontaminate import WORD, find_leaks
from sigtally.llm.jaccard_join import similar_components
from sigtally.llm.jobs import surrogate_key
from sigtally.llm.pieces import default_model, encode
from sigtally.llm.pii import replace_personal_data
from sigtally.llm.quality_rules import judge_quality
from sigtally.llm.work import stored
from sigtally.sources.tables import read_table

ROW = "_row"
LEAKED_WORDS = 10


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, written so that it stays the same."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def judged_by_row(docs: DataFrame) -> DataFrame:
    """Numbered documents whose row number stands in for the id, for operators that decide by id."""
    return docs.withColumn("doc_id", F.col(ROW))


def without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Numbered ``docs`` less the rows whose number is the doc_id of a row of ``rejected``.

    Null and repeated ids in the documents make no difference.  The numbers are
    written first, so that Spark knows their size when it plans the
    join, and moves the texts only if there are too many of them to send around."""
    rows = stored(rejected.select(F.col("doc_id").alias(ROW)), name)
    return docs.join(rows, ROW, "left_anti").select([c for c in docs.columns if c != ROW])


def keep_readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them."""
    docs = numbered(docs)
    return without(docs, judge_quality(judged_by_row(docs)).where("NOT kept"), "unreadable")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the first one.

    Texts without words are like no other and all stay."""
    docs = numbered(docs)
    groups = similar_components(judged_by_row(docs), ngram=5, percent=80)
    return without(docs, groups.where("doc_id != component_id"), "near-duplicates")


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote ten consecutive words of a benchmark item.

    Shorter items, such as an answer of one word, prove nothing and are left out."""
    docs, benchmark = numbered(docs), read_table(spark, tables_dir, "benchmark")
    benchmark = benchmark.where(F.regexp_count("text", F.lit(WORD.pattern)) >= LEAKED_WORDS)
    return without(docs, find_leaks(judged_by_row(docs), benchmark, LEAKED_WORDS).where("contaminated"), "leaks")


def replace_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets; null texts stay."""
    replaced = replace_personal_data(docs, surrogate_key(spark))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return replaced.withColumn("n_chars", length).select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of each text, null for a null text, and give the text as they decode to."""
    return encode(docs, default_model(), decoded="text").withColumn("n_pieces", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_readable),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("personal data", replace_private),
    ("piece ids", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages, each written before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

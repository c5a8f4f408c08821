"""The operators of this package as jobs over a folder of tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigtally.llm.decontaminate import find_leaks
from sigtally.llm.divergence import source_divergence
from sigtally.llm.jaccard_join import similar_components
from sigtally.llm.pieces import default_model, encode
from sigtally.llm.pii import replace_personal_data
from sigtally.llm.quality_model import QuadraticDiscriminant, document_features, features
from sigtally.llm.quality_rules import judge_quality
from sigtally.llm.simhash import near_components
from sigtally.llm.suffix_dedup import remove_repeats
from sigtally.llm.whitening import whiten
from sigtally.llm.work import stored
from sigtally.sources.tables import read_table


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on: ``spark.sigtally.surrogateKey``, or a
    new one, so that runs without the setting can't be matched with each other."""
    return spark.conf.get("spark.sigtally.surrogateKey", None) or secrets.token_hex(32)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur elsewhere too.

    Where a cut leaves part of a character, the text has a replacement mark."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    docs = read_table(spark, tables_dir, "documents")
    return replace_personal_data(docs, surrogate_key(spark)).select("doc_id", "text", "n_replaced")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "class_distance", "word_distance")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, learned from two thirds of the labelled ones.

    Documents whose CRC-32 of the id as text leaves 1 when divided by 3 are
    held out of training, to measure the accuracy on them."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out")
    rows = stored(document_features(read_table(spark, tables_dir, "documents"), ["doc_id"]), "document-features")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    known = rows.select("*", held_out).where("NOT held_out").join(labels, "doc_id")
    model = QuadraticDiscriminant.fit(known, "quality", list(features()))
    scored = rows.select("doc_id", held_out, model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return similar_components(read_table(spark, tables_dir, "documents"), ngram=3, percent=90)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives its exact text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    read_back = encode(docs, default_model(), decoded="decoded")
    return read_back.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.col("text").eqNullSafe(F.col("decoded")).alias("lossless")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return near_components(read_table(spark, tables_dir, "documents"))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the words of each source differ from those of the others in its language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in the first 16 whitened components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))

"""Helpers of the training-data tests."""

import os

import pytest


@pytest.fixture(scope="session")
def small_docs(spark):
    """The smallest documents table."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text", "lang")


@pytest.fixture(scope="session")
def texts(spark):
    """Makes documents of texts, numbered from 0, with a column whose name clashes."""
    return lambda *rows: spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(rows)], "doc_id long, text string, lang string, word int")

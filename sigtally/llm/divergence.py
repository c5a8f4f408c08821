"""How each source's words differ from those of other sources in its language.

Terms are cut and counted in numpy inside the tasks, packed by length: up to 8
bytes fit one 64-bit number and up to 16 fit two, which are radix-sorted and
counted by runs.  Longer terms are sorted as bytes, in buckets of like length.
Spark adds up the runs and compares the sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigtally.llm.work import stored
from sigtally.session import ship_package

SLICE_BYTES = 1 << 22
# A-Z in lower case, a-z and all bytes beyond ASCII; any other byte becomes 0 and ends a term.
_LETTERS = np.array([b | 32 if chr(b).isalpha() else 0 for b in range(128)] + list(range(128, 256)), np.uint8)
# The first n bytes of a big-endian number.
_FIRST = np.array([0] + [(1 << 64) - (1 << 64 - 8 * n) for n in range(1, 9)], np.uint64)


def radix_order(*keys: np.ndarray) -> np.ndarray:
    """The stable order of rows by unsigned numbers, the first key most significant."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(doc: np.ndarray, group: np.ndarray, order: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows that start a run of equal group and keys in ``order``, with its length and number of documents."""
    doc, sorted_keys = doc[order], [key[order] for key in (group, *keys)]
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in sorted_keys], axis=0)
    starts = np.flatnonzero(new)
    new[1:] |= doc[1:] != doc[:-1]
    return order[starts], np.diff(starts, append=len(order)), np.add.reduceat(new, starts, dtype=np.int64)


def term_counts(texts: list[bytes], group: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Count the terms of ``texts`` by the group (a small number) of each text.

    Yields groups, terms, occurrences and numbers of texts, once per packing that has terms."""
    data = _LETTERS[np.frombuffer(b"\0".join([b"", *texts, bytes(16)]), np.uint8)]
    edges = np.flatnonzero((data[1:] != 0) != (data[:-1] != 0)) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    doc = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts - 1, side="right")
    group = group.astype(np.uint32)[doc]
    eights = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    packed = lambda at, n: eights[at].astype(np.uint64) & _FIRST[np.clip(n, 0, 8)]
    for shortest, width in ((1, 8), (9, 16)):
        pick = np.flatnonzero((lengths >= shortest) & (lengths <= width))
        if len(pick):
            words = [packed(starts[pick] + k, lengths[pick] - k) for k in range(0, width, 8)]
            first, n, docs = _runs(doc[pick], group[pick], radix_order(group[pick], *words), *words)
            terms = np.stack([word[first] for word in words], axis=1).astype(">u8").view(f"S{width}")
            yield group[pick][first], terms.ravel().tolist(), n, docs
    for power in range(5, int(lengths.max(initial=0)).bit_length() + 1):
        pick = np.flatnonzero((lengths > max(16, 1 << power - 1)) & (lengths <= 1 << power))
        if len(pick):
            terms = np.array([data[a : a + n].tobytes() for a, n in zip(starts[pick], lengths[pick], strict=True)])
            order = np.argsort(terms, kind="stable")
            order = order[radix_order(group[pick][order])]
            first, n, docs = _runs(doc[pick], group[pick], order, terms)
            yield group[pick][first], terms[first].tolist(), n, docs


def _counter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        group, names = pd.factorize(pd.MultiIndex.from_frame(batch[["lang", "source"]]))
        part = np.cumsum(batch["text"].str.len()) // SLICE_BYTES
        for _, rows in batch.groupby(part.to_numpy()).indices.items():
            for groups, terms, n, docs in term_counts(batch["text"].iloc[rows].tolist(), group[rows]):
                named = names.take(groups)
                lang, source = named.get_level_values(0), named.get_level_values(1)
                yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": n, "docs": docs})


def parts_per_billion(n: Column, total: Column, kept: Column) -> Column:
    """1 + floor(10^9 (n + 2) / (total + 2 kept)) in whole numbers, three decimal digits at a time."""
    size, share = total + 2 * kept, F.lit(1).cast("long")
    rest = n + 2
    for scale in (1_000_000, 1_000, 1):
        share = share + F.lit(scale) * _div(rest * 1000, size)
        rest = (rest * 1000) % size
    return share


def _div(a: Column, b: Column) -> Column:
    """a div b of whole numbers that are not negative."""
    return F.call_function("div", a, b)


def _distance(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the vocabulary of every (lang, source) group with the others of its language.

    Terms are maximal runs of letters A-Z, lower-cased, and characters beyond
    ASCII.  A language keeps the terms that ``min_docs`` or more of its documents
    have, and each group gets a smoothed share of each, in parts per billion.
    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source of the language and the distance (p - q)^2 / (p + q) of the two,
    summed over all kept terms; part ``term`` has the ``top`` terms that are more
    frequent in the group than in its language, by the same distance.

    Null texts, languages and sources count as empty text.  Groups without terms
    have pairs too, of value 0 if the language keeps no term.  Rows are documents,
    even if they repeat an id.  Shares are exact up to 10^15 terms in a language."""
    ship_package(docs.sparkSession)
    lang, source = (F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))
    rows = docs.select(lang, source, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = rows.mapInPandas(_counter, "lang string, source string, term binary, n long, docs long")
    found = found.withColumn("term", F.col("term").cast("string"))
    counts = stored(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "source-terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    kept = stored(kept.drop("docs"), "kept-terms")
    terms = stored(counts.drop("docs").join(kept.hint("merge"), ["lang", "term"]), "kept-source-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own"))
    groups = rows.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = stored(groups.na.fill(0), "source-sizes")
    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term",
        parts_per_billion(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        parts_per_billion(F.lit(0), F.col("total"), F.col("kept")).alias("p0"),
        parts_per_billion(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q"),
    )
    shares = stored(shares, "source-shares")
    frequent = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    pairs = _pair_distances(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, frequent)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, in both directions.

    Most terms are missing in most sources, and a missing term has one share per
    source.  So the sum starts as if no term were in both sources, from the few
    different shares that a source has, and terms in both are then corrected."""
    none = groups.where("kept > 0").select("lang", "source", "own", "kept", parts_per_billion(F.lit(0), F.col("total"), F.col("kept")).alias("p0"))
    other = none.select("lang", F.col("source").alias("item"), F.col("own").alias("item_own"), F.col("p0").alias("item_p0"))
    missing = none.join(other, "lang").where("source != item")
    in_neither = missing.select("lang", "source", "item", ((F.col("kept") - F.col("own") - F.col("item_own")) * _distance(F.col("p0"), F.col("item_p0"))).alias("value"))
    alike = shares.groupBy("lang", "source", "p").count()
    in_one = alike.join(other, "lang").where("source != item").select("lang", "source", "item", (F.col("count") * _distance(F.col("p"), F.col("item_p0"))).alias("value"))
    in_one = in_one.union(in_one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("item_p"), F.col("p0").alias("item_p0"))
    p, p0, q, q0 = (F.col(name) for name in ("p", "p0", "item_p", "item_p0"))
    correction = _distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)
    in_both = shares.join(theirs.hint("merge"), ["lang", "term"]).where("source != item").select("lang", "source", "item", correction.alias("value"))
    every = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    every = every.select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    return every.union(in_neither).union(in_one).union(in_both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

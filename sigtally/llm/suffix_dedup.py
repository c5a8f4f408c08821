"""Remove long passages that occur more than once, with a family of suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigtally.llm.rolling import Substrings
from sigtally.llm.work import stored
from sigtally.session import ship_package

SEED_BYTES = 16
NARROWER = (200, 16, 1)
ENTRY = "fingerprint long, whole long, doc_id long, seed int, first int, last int"


class SuffixFamily:
    """Suffix arrays of the batches seen so far, at most one of each size.

    An array holds one entry for each distinct suffix of a batch, cut to a fixed
    depth, in the order of its fingerprint; equal text stands together, as in
    alphabetical order, and that is all a search for long matches needs.  A new
    batch is merge-scanned against every array.  Two arrays of equal size are
    merged into one of twice the size before the next batch comes, so the
    number of arrays grows with the logarithm of the number of batches."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in a batch (fingerprint, doc_id); returns the fingerprints in it that
        occur twice or more, in the batch or in any array before it."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, new), (_, old) = self.levels.pop(), self.levels.pop()
            merged = new.union(old).groupBy("fingerprint").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
            self.levels.append((2 * size, self._array(merged)))
        own = self._array(suffixes.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")))
        key = own.select("fingerprint")
        matches = [key.join(old.select("fingerprint"), "fingerprint", "left_semi") for _, old in self.levels]
        self.levels.append((1, own))
        return stored(reduce(DataFrame.union, matches, own.where("n > 1").select("fingerprint")), "long-matches")

    @staticmethod
    def _array(entries: DataFrame) -> DataFrame:
        return stored(entries.sortWithinPartitions("fingerprint"), "suffix-array")


def remove_repeats(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    ``docs`` needs doc_id and text; rows that share a doc_id must be copies of
    one another.  Texts count as UTF-8 bytes, null as empty, and matches never
    cross documents.  Strings are judged on the input, overlaps included.

    Every string is placed by its seed, the 16 bytes in it with the smallest
    hash, so equal strings have equal seeds and only suffixes near seeds are
    indexed.  Suffixes that the family finds repeated are followed down: a range
    of strings whose bytes together occur twice is repeated as a whole, one
    whose common bytes occur once is not at all, and any other is cut into
    narrower ranges, down to single strings.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept, the
    remaining bytes."""
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    entries = stored(texts.mapInPandas(_ranges(length, NARROWER[0]), ENTRY), "suffixes")
    family, matches = SuffixFamily(), []
    for batch in range(batches):
        part = entries.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        matches.append(family.add(part.select("fingerprint", "doc_id")))
    near = stored(entries.join(reduce(DataFrame.union, matches), "fingerprint", "left_semi"), "near-repeats")
    texts_with = stored(texts.join(near.select("doc_id").distinct(), "doc_id", "left_semi"), "texts-with-repeats")
    spans = []
    for width in (*NARROWER[1:], None):
        same = near.groupBy("fingerprint", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "seed", "first", "last")).alias("one")
        )
        same = stored(same, "equal-ranges")
        repeated = same.where("n > 1").select("fingerprint", "whole")
        spans.append(near.join(repeated, ["fingerprint", "whole"], "left_semi").select("doc_id", "first", "last"))
        if width is None:
            break
        unclear = same.where("n = 1").select("fingerprint").distinct()
        ranges = same.join(unclear, "fingerprint", "left_semi").select("one.*").groupBy("doc_id").agg(
            F.collect_list(F.struct("seed", "first", "last")).alias("ranges")
        )
        cut = stored(texts_with.join(ranges, "doc_id").mapInPandas(_ranges(length, width), ENTRY), "narrower-ranges")
        again = stored(cut.groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "repeated-again")
        near = cut.join(again, "fingerprint", "left_semi")
    covered = reduce(DataFrame.union, spans).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return texts.join(covered.hint("merge"), "doc_id", "left").mapInPandas(
        _remover(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def seeded_ranges(text: Substrings, size: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ``length``-byte strings of a text, as ranges (seed, first start, last start) with one seed each.

    The seed is the leftmost smallest hash among the string's 16-byte parts.
    Minima over a sliding window are the smaller of a running minimum up to
    its end and one back to its start, within blocks as long as the window."""
    reach = length - SEED_BYTES + 1
    at = np.arange(size - SEED_BYTES + 1)
    place = np.uint64((1 << 31) - 1)
    ranked = (text.hashes(at, at + SEED_BYTES) & ~place) | at.astype(np.uint64)
    blocks = np.concatenate([ranked, np.full(-len(at) % reach, (1 << 64) - 1, np.uint64)]).reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(size - length + 1)
    seeds = (np.minimum(back[starts], ahead[starts + reach - 1]) & place).astype(np.int64)
    new = np.flatnonzero(np.diff(seeds, prepend=-1))
    return seeds[new], new, np.append(new[1:] - 1, len(starts) - 1)


def narrowed(seed: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut ranges at multiples of ``width`` bytes before their seeds; gives the number of each cut too."""
    low, high = (seed - last) // width, (seed - first) // width
    each = high - low + 1
    step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low, each)
    seed, first, last = (np.repeat(x, each) for x in (seed, first, last))
    return seed, np.maximum(first, seed - step * width - width + 1), np.minimum(last, seed - step * width), step


def _ranges(length: int, width: int):
    """Entries for ranges of strings: the fingerprint of the bytes they share, and of all their bytes."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pd.DataFrame(columns=["fingerprint", "whole", "doc_id", "seed", "first", "last"], dtype="int64")]
            given = batch["ranges"] if "ranges" in batch else [None] * len(batch)
            for doc, text, known in zip(batch["doc_id"], batch["text"], given, strict=True):
                data = text.encode("utf-8", "surrogatepass")
                if len(data) < length:
                    continue
                hashed = Substrings(data)
                if known is None:
                    seed, first, last = seeded_ranges(hashed, len(data), length)
                else:
                    seed, first, last = (np.array([r[k] for r in known], np.int64) for k in ("seed", "first", "last"))
                seed, first, last, step = narrowed(seed, first, last, width)
                farthest = np.minimum(step * width + width - 1, length - SEED_BYTES)
                shared = hashed.hashes(seed - step * width, seed - farthest + length)
                whole = hashed.hashes(first, last + length)
                found.append(
                    pd.DataFrame(
                        {"fingerprint": shared.view(np.int64), "whole": whole.view(np.int64), "doc_id": doc, "seed": seed, "first": first, "last": last}
                    )
                )
            yield pd.concat(found)

    return ranges


def _remover(length: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, ranges in zip(batch["doc_id"], batch["text"], batch["ranges"], strict=True):
                kept = text.encode("utf-8", "surrogatepass")
                size, spans = len(kept), 0
                if ranges is not None:
                    edges = np.zeros(size + 1, np.int64)
                    np.add.at(edges, [r["first"] for r in ranges], 1)
                    np.add.at(edges, [r["last"] + length for r in ranges], -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    kept = np.frombuffer(kept, np.uint8)[~gone].tobytes()
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc, size, size - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return remove

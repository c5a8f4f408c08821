"""Near-duplicate groups by SimHash fingerprints, found by the pigeonhole rule with uneven thresholds.

Fingerprints are cut into parts of bits that tend to be set together.  Two
fingerprints that differ in few bits differ in fewer still in some part, so each
one looks up all values near its own in each part.  How near is settled per part
and fingerprint: common values are expensive to look around, and get less of the
total, even none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigtally.llm.components import connected_components
from sigtally.llm.work import stored
from sigtally.session import ship_package

BITS = 64
SEED = 42
HASHES = 1 << 16
# A fingerprint is common if more than one in so many documents has it, so there
# are fewer than that, and they can be sent to every task.
COMMON = 1000
# A looked-up value costs a shuffled row; a candidate only a comparison.
LOOKUP_COST = 8.0


def fingerprint(text: bytes | None, ngram: int) -> int:
    """The SimHash of all ``ngram``-word shingles of a UTF-8 text, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; one without words, or null, has fingerprint zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    n = min(ngram, len(words))
    last = (ends[n - 1 :] - 1).tolist()
    first = [0, *ends[: len(words) - n].tolist()]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(last), HASHES):
        spans = zip(first[i : i + HASHES], last[i : i + HASHES], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, ngram: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``, the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = np.array([fingerprint(text.as_py(), ngram) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": signed.view(np.int64)})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(sign, schema)


def near_components(docs: DataFrame, ngram: int = 4, radius: int = 4, parts: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links reach.  Texts without words share fingerprint
    zero and link like any other.  Rows without a doc_id are grouped too, but
    never name a component, so their component_id is null where no row has one.

    Equal fingerprints are joined first, and only one of each is searched for.
    Fewer ``parts`` mean more lookups per fingerprint and fewer candidates: 3
    suits up to some hundred million different fingerprints, 2 more than that.
    Documents with a common fingerprint get their group without a shuffle."""
    signed = stored(fingerprints(docs, ngram), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    linked = connected_components(near_pairs(distinct, radius, parts), "near-fingerprints")
    linked = stored(linked.toDF("fingerprint", "part_of"), "linked-fingerprints")
    names = linked.join(distinct.hint("merge"), "fingerprint").groupBy("part_of").agg(F.min("first").alias("component_id"))
    named = linked.join(names, "part_of").select("fingerprint", "component_id")
    named = distinct.join(named.hint("merge"), "fingerprint", "left")
    named = stored(named.select("fingerprint", "n", F.coalesce("component_id", "first").alias("component_id")), "named-fingerprints")
    common = F.col("n") * COMMON > signed.count()
    names = F.broadcast(named.where(common).select("fingerprint", F.col("component_id").alias("common_id"), F.lit(True).alias("is_common")))
    split = signed.join(names, "fingerprint", "left")
    rare = split.where("is_common IS NULL").drop("common_id").join(named.where(~common).drop("n").hint("merge"), "fingerprint")
    both = split.where("is_common").withColumnRenamed("common_id", "component_id").unionByName(rare)
    return both.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_pairs(distinct: DataFrame, radius: int, parts: int) -> DataFrame:
    """All pairs (src, dst) of the column ``fingerprint`` that differ in at most ``radius`` bits, some twice."""
    together = _set_together(distinct)
    layout = correlated_parts(together, parts)
    counts = _counts_near(distinct, [half for part in layout for half in _halves(part)], together[-1, -1])
    entries = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), _gathered(part).alias("value")) for i, part in enumerate(layout)]))
    index = distinct.select(F.col("fingerprint").alias("dst"), entries.alias("at")).select("dst", "at.*")
    lookups = distinct.select("fingerprint").mapInPandas(_lookups(layout, counts, radius), "src long, part int, value long")
    found = lookups.join(index.hint("merge"), ["part", "value"])
    return found.where((F.col("dst") < F.col("src")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius)).select("src", "dst")


def _set_together(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, and in the last row and column, all of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            ones = np.ones((len(batch), BITS + 1))
            ones[:, :BITS] = (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)) & 1
            total += ones.T @ ones
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel().astype(np.int64)})

    together = np.zeros((BITS + 1, BITS + 1))
    counts = distinct.select("fingerprint").mapInPandas(count, "i int, j int, n long")
    for i, j, n in counts.groupBy("i", "j").agg(F.sum("n")).collect():
        together[i, j] = n
    return together


def correlated_parts(together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of like size, each of bits that correlate most."""
    n = max(together[-1, -1], 1.0)
    share = together[-1, :-1] / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n**2))
    likeness = np.abs(together[:-1, :-1] / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group: list[int] = []
        while len(group) < (BITS + k) // parts:
            near = group or sorted(free)
            group.append(max(sorted(free), key=lambda bit: likeness[bit, near].sum()))
            free.remove(group[-1])
        groups.append(group)
    return groups


def _halves(part: list[int]) -> tuple[list[int], list[int]]:
    return part[: len(part) // 2], part[len(part) // 2 :]


def _gathered(bits: list[int]) -> Column:
    """The named bits of ``fingerprint`` as one number."""
    one = lambda k, bit: F.shiftleft(F.getbit("fingerprint", F.lit(bit)).cast("long"), k)
    return reduce(lambda a, b: a.bitwiseOR(b), [one(k, bit) for k, bit in enumerate(bits)])


def _counts_near(distinct: DataFrame, halves: list[list[int]], total: float) -> list[np.ndarray]:
    """Per half of a part: how many fingerprints lie at each distance from each value.

    A half has at most 2^16 values, so the result is small whatever the number of
    fingerprints.  Every second one is a share of ``total``, to multiply with the other half."""
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("half"), _gathered(half).alias("value")) for i, half in enumerate(halves)]))
    counts = [np.zeros((len(half) + 1, 1 << len(half))) for half in halves]
    for half, value, n in distinct.select(values.alias("at")).groupBy("at.half", "at.value").count().collect():
        counts[half][0, value] = n if half % 2 else n / total
    for half, count in zip(halves, counts, strict=True):
        for k in range(len(half)):
            count[1:] += count[:-1, np.arange(1 << len(half)) ^ (1 << k)]
    return counts


def allotted(cost: np.ndarray) -> np.ndarray:
    """The cheapest way to deal ``cost.shape[1] - 1`` units over the parts, by dynamic programming.

    ``cost`` is by part, units and row; returns units by part and row."""
    parts, sizes, rows = cost.shape
    best, taken = cost[0], []
    for own in cost[1:]:
        ways = np.full((sizes, sizes, rows), np.inf)
        for units in range(sizes):
            ways[units, units:] = own[units] + best[: sizes - units]
        taken.append(ways.argmin(axis=0))
        best = ways.min(axis=0)
    left, deal = np.full(rows, sizes - 1), np.zeros((parts, rows), np.int64)
    for part in range(parts - 1, 0, -1):
        deal[part] = taken[part - 1][left, np.arange(rows)]
        left = left - deal[part]
    deal[0] = left
    return deal


def _lookups(layout: list[list[int]], counts: list[np.ndarray], radius: int):
    """Per fingerprint and part, the values to look up.

    With radius + 1 units dealt over the parts, two fingerprints within the radius
    differ in fewer bits than the units of at least one part."""

    def flips(width: int, units: int) -> np.ndarray:
        return np.array([sum(1 << k for k in ks) for size in range(units) for ks in combinations(range(width), size)], np.int64)

    def gathered(prints: np.ndarray, bits: list[int]) -> np.ndarray:
        return sum((((prints >> bit) & 1) << k for k, bit in enumerate(bits)), np.zeros_like(prints))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = [[flips(len(part), units) for units in range(radius + 2)] for part in layout]
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            cost = np.zeros((len(layout), radius + 2, len(prints)))
            for p, part in enumerate(layout):
                a, b = (counts[2 * p + h][:, gathered(prints, half)] for h, half in enumerate(_halves(part)))
                for units in range(1, radius + 2):
                    near = sum(a[k] * b[: units - k].sum(axis=0) for k in range(min(units, len(a))))
                    cost[p, units] = near + LOOKUP_COST * len(masks[p][units])
            for p, units in enumerate(allotted(cost)):
                values = gathered(prints, layout[p])
                for i in range(0, len(prints), 1024):
                    for given in np.unique(units[i : i + 1024]):
                        at = i + np.flatnonzero(units[i : i + 1024] == given)
                        near = values[at, None] ^ masks[p][given]
                        yield pd.DataFrame({"src": np.repeat(prints[at], near.shape[1]), "part": p, "value": near.ravel()})

    return look_up

"""Exact n-gram Jaccard join that skips work by the relations between sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigtally.llm.components import connected_components
from sigtally.llm.rolling import Substrings
from sigtally.llm.work import stored
from sigtally.session import ship_package

MINIMA = 96
MISSED = 1e-5
SLACK = 0.25
GROUP_SHINGLES = 2_000_000
BLOCK = 256
LIST_BLOCK = 1024
LIKELY_BASES = 8

_SCATTER = np.random.default_rng(9).integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, ngram: int) -> np.ndarray:
    """Sorted hashes of the distinct ``ngram``-word shingles of ``text``.

    A-Z are lower-cased and words end at ASCII white space.  Fewer words make one
    shingle together; a text without words has none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = min(ngram, len(words))
    return np.unique(Substrings(b" ".join(words) + b" ").hashes(starts[: len(words) - n + 1], ends[n - 1 :]))


def similar_components(docs: DataFrame, ngram: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose shingle sets are linked by Jaccard similarity.

    Two documents link when 100 * intersection >= ``percent`` * union of their
    sets.  Returns doc_id, n_shingles and component_id, the smallest doc_id that
    links reach.  Null and empty texts have no shingles and link with nothing,
    one another included; rows with equal sets are linked whatever their number.

    Equal sets are joined first and only one of each goes on.  Index lists hold
    the sets that agree in several minima of random orders of all shingles; a
    linked pair shares no list with a probability below ``MISSED``.  (Lists of
    single shingles would put all documents that quote one passage into one
    list.)  Each list ties its sets to its first one, if their sketches are
    anywhere near the wanted similarity, and then those sets to one another that
    are still apart and near.  Sets tied together are compared exactly, in groups
    of bounded size.  Tables of sets grow with the corpus, so
    they are merge-joined at every size and never sent to all tasks."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(docs.mapInPandas(_signer(ngram, percent), SIGNED), "shingle-sketches")
    firsts = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")), "equal-sets")
    families = _families(signed, firsts, percent)
    links = _exact_links(docs, families, ngram, percent)
    parts = connected_components(links, "similar-sets")
    named = firsts.join(parts.withColumnRenamed("node", "first"), "first", "left").select(
        "set_id", F.coalesce("component", "first").alias("component_id")
    )
    return signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


SIGNED = "doc_id long, n_shingles long, set_id binary, keys array<long>, sketch binary"


def _signer(ngram: int, percent: int):
    """Per document: the identity of its set, its list keys and its sketch."""
    rows = max(r for r in range(1, 13) if (1 - (percent / 100) ** r) ** (MINIMA // r) <= MISSED or r == 1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = shingles(text, ngram)
                if not len(tokens):
                    found.append((doc, 0, b"", [], b""))
                    continue
                low = np.full(MINIMA, (1 << 64) - 1, np.uint64)
                for i in range(0, len(tokens), 4096):
                    np.minimum(low, (_SCATTER[:, None] * tokens[None, i : i + 4096]).min(axis=1), out=low)
                bands = [low[i : i + rows].tobytes() + bytes([i]) for i in range(0, MINIMA - rows + 1, rows)]
                keys = [int.from_bytes(hashlib.blake2b(b, digest_size=8).digest(), "little", signed=True) for b in bands]
                whole = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
                found.append((doc, len(tokens), whole, keys, (low >> np.uint64(48)).astype(np.uint16).tobytes()))
            yield pd.DataFrame(found, columns=["doc_id", "n_shingles", "set_id", "keys", "sketch"])

    return sign


def _families(signed: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """(node, component) of sets that lists tie together, directly or through others."""
    first = firsts.select(F.col("first").alias("doc_id")).hint("merge")
    distinct = stored(signed.join(first, "doc_id", "left_semi"), "distinct-sets")
    lists = distinct.select("doc_id", F.explode("keys").alias("key"))
    heads = stored(lists.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1"), "list-heads")
    ties = lists.join(heads, "key").where("doc_id != head").select("doc_id", "head").distinct()
    sketch = distinct.select("doc_id", "sketch").hint("merge")
    pairs = ties.join(sketch, "doc_id").join(sketch.select(F.col("doc_id").alias("head"), F.col("sketch").alias("head_sketch")).hint("merge"), "head")
    least = percent / 100 - SLACK
    tied = connected_components(pairs.mapInPandas(_near(least), "src long, dst long"), "tied-to-heads")
    others = lists.join(heads.where("n > 2"), "key").where("doc_id != head").select("key", "doc_id")
    # Only families are tied together here, not all their sets once more.
    joined = connected_components(_ties_past_heads(others, tied, sketch, least), "set-families")
    wider = joined.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    families = tied.join(wider, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
    return families.union(joined.join(tied.select("node").hint("merge"), "node", "left_anti"))


def _ties_past_heads(others: DataFrame, tied: DataFrame, sketch: DataFrame, least: float) -> DataFrame:
    """Ties (src, dst) between families with sets of one list that its head left apart.

    A set that is tied to no other is a family of its own.  ``others`` has the sets of each list but its head.  Most lists are done,
    because their sets are tied already.  The rest are dealt into blocks of
    about ``LIST_BLOCK`` sets, and every pair of blocks is a group of its own."""
    label = tied.select(F.col("node").alias("doc_id"), "component").hint("merge")
    others = others.join(label, "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("family"))
    others = stored(others, "list-families")
    blocks = F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("blocks")
    apart = others.groupBy("key").agg(blocks, F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    dealt = others.join(stored(apart.select("key", "blocks"), "lists-apart"), "key").join(sketch, "doc_id")
    dealt = dealt.withColumn("a", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("key", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "doc_id", "family", "sketch")

    def tie(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(near_families(group, least), columns=["src", "dst"], dtype="int64")

    return dealt.groupBy("key", "a", "b").applyInPandas(tie, "src long, dst long")


def near_families(group: pd.DataFrame, least: float) -> list[tuple[int, int]]:
    """Ties that connect the families of ``group`` (doc_id, family, sketch) as all near pairs do.

    Each family is tied to the smallest one that near pairs reach from it.
    The largest family comes last, as its sets need no comparison with one another."""
    sizes = group.groupby("family")["doc_id"].transform("size")
    group = group.assign(size=sizes).sort_values(["size", "family"])
    label = group["family"].to_numpy(copy=True)
    sketches = np.frombuffer(b"".join(group["sketch"]), np.uint16).reshape(len(group), -1)
    for i in range(len(group) - int(sizes.max())):
        rest = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        for j in rest[(sketches[rest] == sketches[i]).mean(axis=1) >= least]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
    return to_smallest(group["family"].to_numpy(), label)


def to_smallest(nodes: np.ndarray, label: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of each node and the smallest one with its label, where these differ."""
    low = pd.Series(nodes).groupby(label).transform("min")
    return sorted({(int(node), int(least)) for node, least in zip(nodes, low, strict=True) if node != least})


def _near(least: float):
    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(len(batch), -1) for c in ("sketch", "head_sketch"))
                batch = batch[(a == b).mean(axis=1) >= least]
            yield batch[["doc_id", "head"]].set_axis(["src", "dst"], axis=1)

    return near


def _exact_links(docs: DataFrame, families: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Ties (src, dst) that connect the sets of each family as all its links do.

    A family of more than ``GROUP_SHINGLES`` shingles is dealt into blocks, and
    every pair of blocks is a group of its own."""
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).hint("merge")
    expand = lambda batches: (
        pd.DataFrame({"family": b["family"], "doc_id": b["doc_id"], "tokens": [shingles(t, ngram).tobytes() for t in b["text"]]})
        for b in batches
    )
    sets = stored(docs.join(members, "doc_id").mapInPandas(expand, "family long, doc_id long, tokens binary"), "family-sets")
    sizes = sets.groupBy("family").agg(F.ceil(F.sum(F.octet_length("tokens")) / (8 * GROUP_SHINGLES)).cast("int").alias("blocks"))
    dealt = sets.join(stored(sizes, "family-sizes"), "family").withColumn("a", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("b", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
    dealt = dealt.select("family", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "doc_id", "tokens")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(connecting_links(group, percent), columns=["src", "dst"], dtype="int64")

    return dealt.groupBy("family", "a", "b").applyInPandas(link, "src long, dst long")


def connecting_links(group: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Ties that connect the sets of ``group`` (doc_id, tokens) as all its links do.

    Each set is tied to the smallest doc_id that links reach from it, so that the ties are stars.
    Index lists name, for each shingle, the sets that hold it by their position
    in order of size.  They are cut into blocks of positions, and a set skips all
    blocks whose sizes rule out a link.  A set's intersections with a block
    are derived from those of an earlier set that is much like it: only the
    lists of shingles that one of the two lacks are read."""
    sets = [np.frombuffer(tokens, np.uint64) for tokens in group["tokens"]]
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    docs = group["doc_id"].to_numpy()[order]
    sizes = np.array([len(sets[i]) for i in order])
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    codes, width = np.split(codes, np.cumsum(sizes)[:-1]), int(codes.max()) + 1
    index = [_Lists(codes[i : i + BLOCK], width) for i in range(0, len(codes), BLOCK)]
    bases: list[tuple[np.ndarray, dict[int, np.ndarray]]] = []
    label = np.arange(len(codes))
    for p, own in enumerate(codes):
        plain, missing, extra = None, own, own[:0]
        for known in bases[-LIKELY_BASES:]:
            lacks, has = (np.setdiff1d(x, y, assume_unique=True) for x, y in ((own, known[0]), (known[0], own)))
            if len(lacks) + len(has) < len(own) / 2:
                plain, missing, extra = known, lacks, has
                break
        counts = {}
        for b in range(p // BLOCK + 1):
            if 100 * sizes[min(b * BLOCK + BLOCK, len(sizes)) - 1] < percent * sizes[p]:
                continue
            if plain and b not in plain[1]:
                plain[1][b] = index[b].overlaps(plain[0])
            counts[b] = index[b].overlaps(missing) - index[b].overlaps(extra) + (plain[1][b] if plain else 0)
            at = np.arange(b * BLOCK, b * BLOCK + len(counts[b]))
            both = sizes[at] + sizes[p] - counts[b]
            for q in at[(100 * counts[b] >= percent * both) & (at < p)]:
                if label[q] != label[p]:
                    label[label == label[p]] = label[q]
        if not plain:
            bases.append((own, counts))
    return to_smallest(docs, label)


class _Lists:
    """For each shingle, the sets of one block that hold it."""

    def __init__(self, sets: list[np.ndarray], width: int):
        self.n = len(sets)
        owners = np.repeat(np.arange(self.n), [len(s) for s in sets])
        shingle = np.concatenate(sets)
        self.owners = owners[np.argsort(shingle, kind="stable")]
        self.ends = np.cumsum(np.bincount(shingle, minlength=width))

    def overlaps(self, wanted: np.ndarray) -> np.ndarray:
        """How many of the wanted shingles each set holds."""
        starts = np.where(wanted > 0, self.ends[wanted - 1], 0)
        lengths = self.ends[wanted] - starts
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.owners[places], minlength=self.n)

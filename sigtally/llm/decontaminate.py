"""Find passages of benchmark questions and answers inside documents."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigtally.llm.work import stored
from sigtally.session import ship_package

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The same for UTF-8 bytes: lower case, and a blank for every character outside of words.
PLAIN = bytes(b if WORD.match(chr(b)) else ord(" ") for b in bytes(range(256)).lower())
# An automaton takes about 370 bytes a character.
PART_CHARS = 1_500_000
FOUND = "doc_id long, row long, n_words long, hits array<struct<word:int,start:int,end:int>>, items array<string>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_chars: int = PART_CHARS) -> DataFrame:
    """Mark the words of each document that stand in a benchmark window.

    Texts are lower-cased (A-Z) and cut into words of letters, digits and
    characters beyond ASCII.  A window is ``window`` consecutive words of an
    item, or all words of a shorter one.  One automaton over all windows scans
    each document once.  A benchmark of more than ``part_chars`` characters is
    cut into parts with an automaton each, so that what every task holds stays
    bounded; the parts' findings are then put together per document.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item
    ids), contaminated, and spans: (start, end) in characters of the original
    text, end exclusive, for every maximal run of hit words.  Null and empty
    texts have no words; null item texts no windows.  Every row is judged on
    its own, even if it repeats a doc_id.  Without a benchmark nothing is hit."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    parts = list(_parts(benchmark, part_chars))
    if len(parts) > 1:
        docs = stored(docs, "numbered-texts")
    found = reduce(DataFrame.union, [docs.mapInPandas(_Scanner(part, window), FOUND) for part in parts])
    if len(parts) > 1:
        joined = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        found = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), joined("hits"), joined("items"))
    before = lambda hit, i: F.coalesce(F.get("hits", i - 1)["word"] == hit["word"] - 1, F.lit(False))
    after = lambda hit, i: F.coalesce(F.get("hits", i + 1)["word"] == hit["word"] + 1, F.lit(False))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.zip_with(
            F.filter("hits", lambda hit, i: ~before(hit, i)),
            F.filter("hits", lambda hit, i: ~after(hit, i)),
            lambda first, last: F.struct(first["start"].alias("start"), last["end"].alias("end")),
        ).alias("spans"),
    )


def _parts(benchmark: DataFrame, part_chars: int) -> Iterator[Broadcast]:
    """The benchmark's (item id, words), broadcast in parts of bounded size."""
    context = benchmark.sparkSession.sparkContext
    part, size = [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = WORD.findall((text or "").translate(LOWER))
        if part and size + len(text or "") > part_chars:
            yield context.broadcast(part)
            part, size = [], 0
        part.append((item, words))
        size += len(text or "")
    yield context.broadcast(part)


class _Scanner:
    """Scans batches of documents with the automaton of one benchmark part."""

    def __init__(self, part: Broadcast, window: int):
        self.part, self.window = part, window

    def automaton(self) -> ahocorasick.Automaton:
        """Windows with a blank around each word, each with its length in words and its items."""
        items = defaultdict(set)
        for item, words in self.part.value:
            for i in range(max(1, len(words) - self.window + 1) if words else 0):
                items[tuple(words[i : i + self.window])].add(item)
        machine = ahocorasick.Automaton()
        for words, owners in items.items():
            machine.add_word(f" {' '.join(words)} ", (len(words), owners))
        machine.make_automaton()
        return machine

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = self.automaton()
        for batch in batches:
            rows = [self.scan(machine, text) for text in batch["text"]]
            found = pd.DataFrame(rows, columns=["n_words", "hits", "items"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            found.insert(1, "row", batch["row"].to_numpy())
            yield found

    @staticmethod
    def scan(machine: ahocorasick.Automaton, text: str) -> tuple[int, list, list]:
        """Number of words, hit words with their places, and items of a text.

        Words are cut as UTF-8 bytes, which takes a fraction of the time that
        ``WORD`` takes.  Only texts with a hit need the places of their words."""
        words = text.encode().translate(PLAIN).split()
        matches = list(machine.iter(f" {b' '.join(words).decode()} ")) if words and len(machine) else []
        if not matches:
            return len(words), [], []
        places = [match.span() for match in WORD.finditer(text.translate(LOWER))]
        ends = list(accumulate(end - start + 1 for start, end in places))
        hit, items = set(), set()
        for end, (length, owners) in matches:
            last = bisect_right(ends, end - 1)
            hit.update(range(last - length + 1, last + 1))
            items |= owners
        return len(words), [(i, *places[i]) for i in sorted(hit)], sorted(items)

"""SentencePiece encoding and decoding over a piece table."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType

from sigtally.session import ship_package

SPACE = "▁"
NO_PIECE = np.iinfo(np.int32).max
# Enough for every code point.
CHAR_BITS = 21
CACHED_WORDS = 250_000
WORDS_AT_ONCE = 10_000
ROWS = 500
# Pieces have blanks only at their start, so texts can be cut where blanks begin.
WORDS = re.compile(" +[^ ]*")


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """The pieces of a merge model: id, piece, score, and byte (0 to 255 for byte pieces, else null)."""
    read = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = []
    for i in range(read.get_piece_size()):
        if not (read.is_control(i) or read.is_unknown(i)):
            piece = read.id_to_piece(i)
            rows.append((i, piece, float(read.get_score(i)), int(piece[3:5], 16) if read.is_byte(i) else None))
    return spark.createDataFrame(rows, "id int, piece string, score double, byte int")


class PieceLattice:
    """Cuts words into pieces as the merge model does, many words at a time.

    All pieces that start at each character are found by joining the text, one
    character after another, with the table of how pieces begin.  They are the edges of
    the words' lattice.  Scores are the ranks of merges, so a path is not as good as
    their sum: from single characters on, neighbouring edges are joined instead, the
    best-ranked piece first."""

    def __init__(self, table: list[tuple]):
        spelled = [(i, piece.replace(SPACE, " "), score) for i, piece, score, byte in table if byte is None]
        begun = {"": 0}
        for _, piece, _ in spelled:
            for end in range(1, len(piece) + 1):
                begun.setdefault(piece[:end], len(begun))
        # Row k leads from a beginning and its next character to beginning k + 1.
        self.longer = np.array([begun[text[:-1]] << CHAR_BITS | ord(text[-1]) for text in begun if text], np.int64)
        self.piece = np.full(len(begun), -1, np.int32)
        self.piece[[begun[piece] for _, piece, _ in spelled]] = [i for i, _, _ in spelled]
        self.longest = max((len(piece) for _, piece, _ in spelled), default=1)
        # The last one is that of id -1, which is no piece.
        self.rank = np.full(max((row[0] for row in table), default=-1) + 2, NO_PIECE, np.int32)
        self.rank[[i for i, _, _ in spelled]] = np.unique([-score for _, _, score in spelled], return_inverse=True)[1]
        self.byte = np.zeros(256, np.int32)
        for i, _, _, byte in table:
            if byte is not None:
                self.byte[byte] = i

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, none of them empty, one after another, and how many each word has.

        A character that no piece spells has the ids of its UTF-8 bytes."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        edges = self._edges(chars, np.repeat(np.cumsum(sizes), sizes) - np.arange(chars.size))
        start = self._merged(edges, np.repeat(np.arange(len(words), dtype=np.int32), sizes))
        ids = edges[start, np.diff(start, append=chars.size)]
        odd = np.flatnonzero(ids < 0)
        letters, letter = np.unique(chars[start[odd]], return_inverse=True)
        octets = [chr(c).encode("utf-8") for c in letters]
        n = np.ones(ids.size, np.int64)
        n[odd] = np.array([len(o) for o in octets], np.int64)[letter]
        first = np.cumsum(n) - n
        spread = np.repeat(ids, n)
        for k in range(4):
            more = n[odd] > k
            kth = np.array([o[k] if len(o) > k else 0 for o in octets], np.int64)
            spread[first[odd[more]] + k] = self.byte[kth[letter[more]]]
        return spread, np.add.reduceat(n, np.searchsorted(start, np.cumsum(sizes) - sizes))

    def _edges(self, chars: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The id of the piece from each character on with each length, or -1; ``left`` characters are in the word.

        The last column stands for all greater lengths."""
        index = pd.Index(self.longer)
        edges = np.full((chars.size, self.longest + 2), -1, np.int32)
        at, begun = np.arange(chars.size), np.zeros(chars.size, np.int64)
        for length in range(1, self.longest + 1):
            begun = index.get_indexer(begun << CHAR_BITS | chars[at + length - 1]) + 1
            edges[at, length] = self.piece[begun]
            on = (begun > 0) & (left[at] > length)
            at, begun = at[on], begun[on]
        return edges

    def _merged(self, edges: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Where the parts of all words start, once no two neighbours make a piece.

        Each round joins the best-ranked pair of every word, the leftmost of equal ones.
        Equal ones further on are joined in the same round, unless one of them makes a
        better pair possible, so a long word takes few rounds."""
        starts = np.ones(word.size, bool)
        start, end = np.arange(word.size, dtype=np.int32), np.arange(1, word.size + 1, dtype=np.int32)

        def rank(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            """Ranks of the pieces from part ``first`` to part ``last``; none reaches into another word."""
            begin = start.take(first, mode="clip").astype(np.int64)
            length = end.take(last, mode="clip") - begin
            return self.rank[edges.take(begin * edges.shape[1] + np.minimum(length, self.longest + 1))]

        ranks = self.rank[edges[:, 2]]
        while start.size:
            ranks[-1] = NO_PIECE
            opening = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, opening), np.diff(opening, append=start.size))
            keep = best < NO_PIECE
            pair = np.flatnonzero((ranks == best) & keep)
            later = np.diff(word[pair], prepend=-1) == 0
            if later.any():
                new = np.minimum(np.minimum(rank(pair - 1, pair + 1), rank(pair - 2, pair + 1)), rank(pair, pair + 2))
                alone = np.isin(word[pair], word[pair[new < best[pair]]])
                pair = pair[~(later & alone)]
                run = np.flatnonzero(np.diff(pair, prepend=-2) != 1)
                place = np.arange(pair.size) - np.repeat(run, np.diff(run, append=pair.size))
                pair = pair[place % 2 == 0]
            starts[start[pair + 1]] = False
            end[pair] = end[pair + 1]
            keep[pair + 1] = False
            joined = np.cumsum(keep, dtype=np.int32)[pair] - 1
            start, end, word, ranks = start[keep], end[keep], word[keep], ranks[keep]
            for part in (joined, joined[joined > 0] - 1):
                ranks[part] = rank(part, part + 1)
        return np.flatnonzero(starts)


def segment_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """The segmentation (word, ids) of each distinct word, in which ``SPACE`` stands for a blank.

    Null and empty words are left out."""
    ship_package(words.sparkSession)
    shared = words.sparkSession.sparkContext.broadcast(PieceLattice([tuple(row) for row in pieces.collect()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, sizes = shared.value.segment([word.replace(SPACE, " ") for word in batch["word"].to_pylist()])
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            yield _put(batch, "ids", pa.ListArray.from_arrays(offsets, pa.array(ids)))

    return words.where("word != ''").select("word").distinct().mapInArrow(run, "word string, ids array<int>")


def encode(docs: DataFrame, model: str, decoded: str | None = None) -> DataFrame:
    """Add the piece ids of each row's text as column ids, the same that the model gives.

    Every task cuts the distinct words of its rows with the lattice and puts their ids
    where they occur, so no text and no word is moved.  A null text has null ids, an
    empty one none.

    The mark that stands for a blank in pieces is spelled in bytes where a text has
    it, so that the ids give back every text.  With ``decoded``, the text that they
    spell is put in that column."""
    spark = docs.sparkSession
    ship_package(spark)
    table = [tuple(row) for row in piece_table(spark, model).collect()]
    shared = spark.sparkContext.broadcast((PieceLattice(table), table))
    schema = docs.drop("ids").schema.add("ids", ArrayType(IntegerType()))
    if decoded and decoded not in schema.names:
        schema = schema.add(decoded, StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, table = shared.value
        coded = _with_ids(batches, lattice)
        return _with_text(coded, table, decoded) if decoded else coded

    return docs.drop("ids").mapInArrow(run, schema)


def _with_ids(batches: Iterator[pa.RecordBatch], lattice: PieceLattice) -> Iterator[pa.RecordBatch]:
    """Cut each distinct word once, and put its ids where it occurs.

    Words are remembered from one slice of rows to the next, up to ``CACHED_WORDS``."""
    known: dict[str, int] = {}
    ids, sizes = np.empty(0, np.int32), np.empty(0, np.int64)
    for part in _slices(batches):
        words = [WORDS.findall(" " + text) if text else [] for text in part["text"].to_pylist()]
        each = list(chain.from_iterable(words))
        if len(known) >= CACHED_WORDS:
            known, ids, sizes = {}, ids[:0], sizes[:0]
        fresh = list(set(each).difference(known))
        known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
        cut = [lattice.segment(fresh[at : at + WORDS_AT_ONCE]) for at in range(0, len(fresh), WORDS_AT_ONCE)]
        ids, sizes = np.concatenate([ids, *[c[0] for c in cut]]), np.concatenate([sizes, *[c[1] for c in cut]])
        codes = np.fromiter(map(known.__getitem__, each), np.int64, len(each))
        lengths = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], lengths) + np.arange(ends[-1])
        rows = np.cumsum([0, *map(len, words)])
        offsets = pa.array(ends[rows], pa.int32())
        yield _put(part, "ids", pa.ListArray.from_arrays(offsets, pa.array(ids[places]), mask=part["text"].is_null()))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _put(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """Replace or add a column."""
    if name in batch.schema.names:
        return batch.set_column(batch.schema.names.index(name), name, column)
    return batch.append_column(name, column)


def decode(encoded: DataFrame, pieces: DataFrame, column: str = "decoded") -> DataFrame:
    """Add the text that each row's ids spell; the exact text for ids made by ``encode``."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast([tuple(row) for row in pieces.collect()])
    run = lambda batches: _with_text(_slices(batches), shared.value, column)
    return encoded.drop(column).mapInArrow(run, encoded.drop(column).schema.add(column, StringType()))


def _with_text(batches: Iterator[pa.RecordBatch], table: list[tuple], column: str) -> Iterator[pa.RecordBatch]:
    spelled = [b""] * (max((row[0] for row in table), default=-1) + 1)
    for i, piece, _, byte in table:
        spelled[i] = bytes([byte]) if byte is not None else piece.replace(SPACE, " ").encode("utf-8")
    spelled = pa.array(spelled, pa.binary())
    for batch in batches:
        ids = batch["ids"]
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        parts = pa.ListArray.from_arrays(offsets, spelled.take(ids.flatten()), mask=ids.is_null())
        yield _put(batch, column, pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1))

"""Packs tokenized documents into training sequences of a fixed capacity.

Only the histogram of piece lengths decides how pieces combine, so planning
takes the same time for a thousand documents as for a billion.  The plan uses
exact-complement hashing: for a length it looks up a single, a pair or a triple
of other lengths that fills the gap exactly, as often as the counts allow; what
is left is placed best fit.  Spark then numbers the pieces of each length and
gives every number its place by the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from thermocline.llm.storage import stored
from thermocline.llm.textbytes import NOT_SPACE, byte_table, runs, slices, span_hashes, text_bytes

# Words whose token ids one worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000
# Pieces of one length that are numbered in one window group, on average at most.
ROWS_PER_GROUP = 50_000

# A full stop or comma after an ASCII letter or digit always starts a new token.
ALPHANUMERIC = byte_table(bytes(x for x in range(128) if chr(x).isalnum()))
STOP = byte_table(b".,")

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordEncoder:
    """Token ids of whole texts by a word-level tokenizer.

    Such a tokenizer drops white space and keeps letters, digits and punctuation
    apart, so each different word is tokenized once and remembered.  The ids are
    those of the text tokenized in one go.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self._reset()

    def _reset(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of words; the next two tell where their ids are
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.starts, self.lengths = np.insert(self.starts, at, starts[order]), np.insert(self.lengths, at, lengths[order])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a string column, and the n + 1 borders of the texts in them."""
        data, borders = text_bytes(texts)
        stops = STOP[data]
        stops[1:] &= ALPHANUMERIC[data[:-1]]
        stops[:1] = False
        first, last, words = runs(NOT_SPACE[data], borders, stops)
        if not len(first):
            return np.zeros(0, np.uint32), np.zeros(len(borders), np.int64)
        codes, hashes = pd.factorize(span_hashes(data, first, last))
        if len(self.known) > CACHED_WORDS:
            self._reset()
        missing = np.searchsorted(self.known, hashes, "right") == np.searchsorted(self.known, hashes)
        if missing.any():
            where = np.empty(len(hashes), np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            self._learn(hashes[missing], [raw[first[i]:last[i]].decode() for i in where[missing]])
        word = np.searchsorted(self.known, hashes)[codes]
        lengths = self.lengths[word]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[word] - before[:-1], lengths) + np.arange(before[-1])]
        return ids, before[words]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The process's encoder: a worker's later tasks find the words of its earlier ones."""
    return WordEncoder(tokenizer_path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of every document: its place in the document, length and checksum.

    A document's ids are followed by ``end_id``; a null or empty text is that id
    alone.  Documents longer than ``capacity`` are cut into pieces of it, the
    last one shorter.  Repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for at, to in slices(batch.column(1)):
                keys = batch.column(0).slice(at, to - at)
                ids, borders = encoder.encode(batch.column(1).slice(at, to - at))
                ids = np.insert(ids, borders[1:], np.uint32(end_id)).astype("<u4", copy=False)
                borders = borders + np.arange(len(borders))
                sizes = np.diff(borders)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                begin, raw = (borders[row] + start) * 4, memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + length * 4).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(row)).cast(pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column)).mapInArrow(cut, PIECES)


class _Stock:
    """How many pieces of each length are left, with an index of the pair sums."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64).copy()
        self.changes = 0
        self._index_pairs()

    def _index_pairs(self) -> None:
        there = np.flatnonzero(self.counts)
        self.pair_sums = np.zeros(len(self.counts), bool)
        for a in there:
            sums = there[there <= len(self.counts) - 1 - a] + a
            self.pair_sums[sums] = True
        self.changes = 0

    def pair(self, gap: int, most: int) -> list[int] | None:
        """The pair with this sum whose longer piece is the longest, at most ``most``."""
        longer = np.arange(min(gap - 1, most), (gap - 1) // 2, -1)
        fits = (self.counts[longer] > 0) & (self.counts[gap - longer] > np.where(longer * 2 == gap, 1, 0))
        if not fits.any():
            return None
        a = int(longer[np.argmax(fits)])
        return [a, gap - a]

    def complement(self, gap: int) -> list[int] | None:
        """One, two or three lengths in stock that fill the gap exactly."""
        if gap == 0:
            return []
        if self.counts[gap]:
            return [gap]
        if found := self.pair(gap, gap):
            return found
        longest = np.arange(gap - 2, (gap - 1) // 3, -1)
        for a in longest[(self.counts[longest] > 0) & self.pair_sums[gap - longest]].tolist():
            self.counts[a] -= 1
            found = self.pair(gap - a, a)
            self.counts[a] += 1
            if found:
                return [a, *found]
        return None

    def take(self, lengths: list[int]) -> int:
        """Take this combination as often as the stock allows; returns how often."""
        need = Counter(lengths)
        times = min(int(self.counts[x]) // n for x, n in need.items())
        for x, n in need.items():
            self.counts[x] -= n * times
            self.changes += self.counts[x] == 0
        if self.changes >= 32:
            self._index_pairs()
        return times


def plan_packing(counts: np.ndarray) -> np.ndarray:
    """Places for all pieces, given how many there are of each length.

    ``counts[x]`` pieces have length x; the last index is the capacity.  Returns
    rows (length, first number, pieces per sequence, first sequence, offset):
    from its first number on, pieces of that length fill one sequence after the
    other.  The rows are sorted by length and first number.  Each combination
    uses up a length at least, so there are at most ``capacity`` of them.
    """
    capacity, stock = len(counts) - 1, _Stock(counts)
    used, places, sequences = np.zeros(capacity + 1, np.int64), [], 0

    def place(lengths: list[int]) -> None:
        nonlocal sequences
        times, offset = stock.take(lengths), 0
        for x, n in sorted(Counter(lengths).items(), reverse=True):
            places.append((x, used[x], n, sequences, offset))
            used[x] += n * times
            offset += n * x
        sequences += times

    for x in range(capacity, 0, -1):  # exact complements first
        while stock.counts[x]:
            stock.counts[x] -= 1
            rest = stock.complement(capacity - x)
            stock.counts[x] += 1
            if rest is None:
                break
            place([x, *rest])
    while stock.counts.any():  # then the longest piece that fits, or the rest of the gap at once
        lengths, gap = [], capacity
        while gap:
            rest = stock.complement(gap) if lengths else None
            fitting = np.flatnonzero(stock.counts[:gap + 1])
            more = rest or ([int(fitting[-1])] if len(fitting) else [])
            if not more:
                break
            for x in more:
                stock.counts[x] -= 1
            lengths += more
            gap -= sum(more)
        for x in lengths:
            stock.counts[x] += 1
        place(lengths)
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Reads ``pieces`` more than once: pass a stored table.  No two pieces overlap
    and every sequence is gapless from offset 0.  An empty table stays empty.
    """
    kept, counts = pieces.columns, np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    groups = int(counts.max() // ROWS_PER_GROUP) + 1
    plan = plan_packing(counts)
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = keyed.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n")).drop("_n")
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start"))
    numbered = keyed.withColumn("_number", number - F.lit(1)).join(before, ["length", "_group"])
    numbered = numbered.select(*kept, (F.col("_number") + F.col("_before")).alias("_number"))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    width = int(counts.max()) + 1
    keys = plan[:, 0] * width + plan[:, 1]

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("_number").to_numpy()
            _, first, per_sequence, sequence, offset = plan[np.searchsorted(keys, length * width + number, "right") - 1].T
            turn, place = np.divmod(number - first, per_sequence)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence + turn), pa.array(offset + place * length)], names=[*kept, "sequence_id", "offset"])

    return numbered.mapInArrow(located, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, **columns: str) -> DataFrame:
    """Tokenizes documents and packs them into sequences of at most ``capacity`` ids.

    Returns per piece ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset``.  See :func:`tokenized_pieces` for nulls and long texts.
    """
    return packed(stored(tokenized_pieces(docs, tokenizer_path, capacity, **columns), "pieces"), capacity)

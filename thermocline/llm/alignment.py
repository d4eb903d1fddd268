"""Aligns the tokens that two tokenizers make of the same texts.

Places where tokens of both end cut a text into groups, and every pair of tokens
that overlap is a link.  Neither tokenizer joins a word to the white space behind
it, so a text falls into parts that are tokenized on their own and remembered.

That makes alignments composable.  A range of bytes, cut anywhere, becomes a
fragment: an open prefix, closed groups and an open suffix.  Putting fragments
together is associative, so very long documents are aligned range by range in
different tasks and composed as a tree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.storage import stored
from thermocline.llm.textbytes import WHITE_SPACE, byte_table, slices, span_hashes, text_bytes

# Longer documents are aligned in ranges of this size.
RANGE_BYTES = 1 << 16
# Neighbouring fragments that one step of the tree composes.
FAN_IN = 16
# Parts of texts that one worker remembers before it starts afresh.
REMEMBERED_PARTS = 150_000
# New parts that are tokenized together, and bytes of texts that are aligned together.
LEARNED_AT_ONCE = 8192
SLICE_BYTES = 1 << 19
# Link counts that are broadcast at once.
COUNTS_PER_BROADCAST = 2_000_000

# A text is only cut before these.
_BREAKS = byte_table(b" \n")
_ASCII_SPACE = byte_table(WHITE_SPACE + bytes(range(0x1C, 0x20)))
# The last two UTF-8 bytes of every other white space character: U+0085, A0, 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
_WIDE_SPACE = np.array([0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F], np.uint16)

_MEASURES = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<bigint>, whole boolean"
_FRAGMENT = f"row bigint, doc_id bigint, range bigint, head binary, tail binary, {_MEASURES}"


def cuts(data: np.ndarray) -> np.ndarray:
    """Where a part of a text may begin: at a space or line feed that follows no white space.

    The first two bytes are never such a place, because what is before them isn't known.
    """
    if len(data) < 3:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(_BREAKS[data[2:]] & ~_ASCII_SPACE[data[1:-1]]) + 2
    wide = data[at - 1] >= 0x80
    return at[~(wide & np.isin(data[at - 2].astype(np.uint16) << 8 | data[at - 1], _WIDE_SPACE))]


class Alignment(NamedTuple):
    """What is known of a text whose ends are ends of tokens; ``+`` appends the text behind it.

    ``groups`` holds ``a1,a2|b1`` per group, joined by semicolons.  ``pairs`` are
    different links as ``a * size of b's vocabulary + b`` and ``times`` tells how often
    each occurs.  ``whole`` is false if either tokenizer loses something of the text.
    """

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = np.zeros(0, np.int64)
    times: np.ndarray = np.zeros(0, np.int64)
    whole: bool = True

    def __add__(self, other: Alignment) -> Alignment:
        pairs, where = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(where, np.concatenate([self.times, other.times]), len(pairs)).astype(np.int64)
        groups = ";".join(x for x in (self.groups, other.groups) if x)
        return Alignment(*(x + y for x, y in zip(self[:3], other[:3], strict=True)), groups, pairs, times, self.whole and other.whole)


class Aligner:
    """Aligns byte-level BPE (a) with a sentencepiece BPE model (b), remembering parts of texts."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        letters = {byte_level_letter(x): x for x in range(256)}
        self.a_bytes = [bytes(map(letters.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("\n" in x or "▁" in x.lstrip("▁") for x in pieces):
            raise ValueError(f"{b_path} has tokens that go on behind a word")
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.numbers = np.zeros((0, 5), np.int64)  # a tokens, b tokens, groups, links, whether the part is whole
        self.links = np.zeros(0, np.int64)

    def _learn(self, parts: list[bytes]) -> None:
        texts = [x.decode() for x in parts]
        a_ids = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b_ids = [x[2:] for x in self.b.encode(["\n" + x for x in texts], num_threads=1)]  # without the space it adds and the line feed
        whole = np.array([b"".join(map(self.a_bytes.__getitem__, a)) == x == b"".join(map(self.b_bytes.__getitem__, b)) for x, a, b in zip(parts, a_ids, b_ids, strict=True)])
        a_ids, b_ids = ([x if w else [] for x, w in zip(ids, whole, strict=True)] for ids in (a_ids, b_ids))
        a, b = (np.fromiter((i for x in ids for i in x), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ends = np.union1d(a_ends, b_ends)  # the bytes up to each end, from the one before, belong to one token of either
        links = a[np.searchsorted(a_ends, ends)] * len(self.b_bytes) + b[np.searchsorted(b_ends, ends)]
        last = np.cumsum([len(x) if w else 0 for x, w in zip(parts, whole, strict=True)])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        counts = [np.diff(np.searchsorted(x, last, "right"), prepend=0) for x in (a_ends, b_ends, common, ends)]
        a_texts, b_texts = ([str(i) for i in ids.tolist()] for ids in (a, b))
        a_to, b_to = (np.searchsorted(x, common, "right").tolist() for x in (a_ends, b_ends))
        groups = [f"{','.join(a_texts[i:j])}|{','.join(b_texts[k:m])}" for i, j, k, m in zip([0, *a_to], a_to, [0, *b_to], b_to)]
        borders = [0, *accumulate(counts[2].tolist())]
        for part, begin, end in zip(parts, borders, borders[1:]):
            self.known[part] = len(self.groups)
            self.groups.append(";".join(groups[begin:end]))
        self.numbers = np.concatenate([self.numbers, np.column_stack([*counts, whole])])
        self.links = np.concatenate([self.links, links])

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """One :class:`Alignment` per text; each text begins with white space or is empty."""
        data, borders = text_bytes(texts)
        starts = np.union1d(cuts(data), borders[:-1][borders[:-1] < borders[1:]])
        ends, owned = np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, borders)
        codes, different = pd.factorize(span_hashes(data, starts, ends))
        where = np.empty(len(different), np.int64)
        where[codes[::-1]] = np.arange(len(codes))[::-1]
        raw = data.tobytes()
        parts = [raw[i:j] for i, j in zip(starts[where].tolist(), ends[where].tolist(), strict=True)]
        if len(self.known) > REMEMBERED_PARTS:
            self._forget()
        new = [x for x in parts if x not in self.known]
        for at in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[at:at + LEARNED_AT_ONCE])
        part = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))[codes]
        numbers = self.numbers[part]
        sums = np.diff(np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(numbers, 0)])[owned], axis=0)
        whole = sums[:, 4] == np.diff(owned)
        # Links of every text, sorted: its number and the pair in one value.
        first = np.cumsum(self.numbers[:, 3]) - self.numbers[:, 3]
        counts = numbers[:, 3]
        before = np.cumsum(counts) - counts
        links = self.links[np.repeat(first[part] - before, counts) + np.arange(counts.sum())]
        row = np.repeat(np.repeat(np.arange(len(texts)), np.diff(owned)), counts)
        width = len(self.a_bytes) * len(self.b_bytes)
        pairs, times = np.unique(row * width + links, return_counts=True)
        offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * width), pa.int32())
        names, bounds = [self.groups[i] for i in part.tolist()], owned.tolist()
        groups = [";".join(filter(None, names[i:j])) for i, j in zip(bounds, bounds[1:])]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (pairs % width, times)]
        return pa.RecordBatch.from_arrays([*(pa.array(sums[:, i]) for i in range(3)), pa.array(groups, pa.string()), *lists, pa.array(whole)], names=list(Alignment._fields))

    def align_bytes(self, data: bytes) -> Alignment:
        """The alignment of one text whose ends are ends of tokens."""
        batch = self.align(pa.array([data.decode()], pa.large_string()))
        *scalars, pairs, times, whole = (x[0] for x in batch.columns)
        return Alignment(*(x.as_py() for x in scalars), pairs.values.to_numpy(), times.values.to_numpy(), whole.as_py())


def byte_level_letter(byte: int) -> str:
    """The letter that stands for a byte in byte-level BPE: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return chr(byte) if byte in printable else chr(0x100 + sum(x not in printable for x in range(byte)))


class Fragment(NamedTuple):
    """A range of a text's bytes: what is before its first cut, between its cuts, and behind the last.

    Without any cut, ``head`` holds all bytes and there is no ``body``.
    """

    head: bytes
    body: Alignment | None = None
    tail: bytes = b""


def fragment(data: bytes, aligner: Aligner) -> Fragment:
    """The fragment of a range of bytes that may begin and end anywhere, also inside a character."""
    places = cuts(np.frombuffer(data, np.uint8))
    if not len(places):
        return Fragment(data)
    first, last = int(places[0]), int(places[-1])
    return Fragment(data[:first], aligner.align_bytes(data[first:last]), data[last:])


def compose(left: Fragment, right: Fragment, aligner: Aligner) -> Fragment:
    """The fragment of two neighbouring ranges; associative in what :func:`closed` makes of it."""
    if left.body is not None and right.body is not None:
        return Fragment(left.head, left.body + aligner.align_bytes(left.tail + right.head) + right.body, right.tail)
    middle = fragment((left.head if left.body is None else left.tail) + right.head, aligner)
    if left.body is None and right.body is None:
        return middle
    if middle.body is None:
        return Fragment(middle.head, right.body, right.tail) if left.body is None else Fragment(left.head, left.body, middle.head)
    if left.body is None:
        return Fragment(middle.head, middle.body + aligner.align_bytes(middle.tail) + right.body, right.tail)
    return Fragment(left.head, left.body + aligner.align_bytes(middle.head) + middle.body, middle.tail)


def closed(whole: Fragment, aligner: Aligner) -> Alignment:
    """The alignment of a text of which all ranges are composed."""
    if whole.body is None:
        return aligner.align_bytes(whole.head)
    return aligner.align_bytes(whole.head) + whole.body + aligner.align_bytes(whole.tail)


@lru_cache(maxsize=1)
def process_aligner(a_path: str, b_path: str) -> Aligner:
    """The process's aligner: a worker's later tasks find the parts of its earlier ones.

    Spark runs a task per core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(a_path, b_path)


def _fragment_rows(rows: list[tuple[int, int | None, int, Fragment]]) -> pa.RecordBatch:
    """Fragments with their document's row and id and their range's number, as ``_FRAGMENT``; no ``n_a`` means no body."""
    columns = zip(*((*keys, x.head, x.tail, *(x.body or [None] * 7)) for *keys, x in rows), strict=True)
    kinds = [*[pa.int64()] * 3, *[pa.binary()] * 2, *[pa.int64()] * 3, pa.string(), *[pa.list_(pa.int64())] * 2, pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in _FRAGMENT.split(", ")])


def _read_fragment(row: dict) -> Fragment:
    body = [row[x] for x in Alignment._fields]
    return Fragment(row["head"], None if row["n_a"] is None else Alignment(*body[:4], *(np.array(x, np.int64) for x in body[4:6]), body[6]), row["tail"])


def _aligned_by_ranges(texts: DataFrame, a_path: str, b_path: str, range_bytes: int) -> DataFrame:
    """The alignment of every text in ``texts`` (``doc_id`` and ``text``), whose ranges are spread over all tasks."""
    ranges = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.encode(F.concat(F.lit(" "), "text"), "UTF-8").alias("data"))
    ranges = ranges.select("*", F.explode(F.expr(f"sequence(0L, (octet_length(data) - 1) div {range_bytes})")).alias("range"))
    ranges = ranges.select("row", "doc_id", "range", F.expr(f"substring(data, cast(range * {range_bytes} + 1 as int), {range_bytes})").alias("data"))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = process_aligner(a_path, b_path)
        for batch in batches:
            for *keys, data in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3), strict=True):
                yield _fragment_rows([(*keys, fragment(data.as_py(), aligner))])

    def composed(last: bool):
        def joined(group: pa.Table) -> pa.Table:
            aligner, rows = process_aligner(a_path, b_path), group.sort_by("range").to_pylist()
            whole = reduce(lambda x, y: compose(x, y, aligner), map(_read_fragment, rows))
            whole = Fragment(b"", closed(whole, aligner)) if last else whole
            return pa.Table.from_batches([_fragment_rows([(rows[0]["row"], rows[0]["doc_id"], rows[0]["range"] // FAN_IN, whole)])])

        return joined

    fragments = stored(ranges.repartition("row", "range").mapInArrow(opened, _FRAGMENT), "fragments")
    last = fragments.agg(F.max("range")).first()[0] or 0
    while last:  # one level of the tree; every document here has two ranges at least
        fragments = fragments.groupBy("row", F.expr(f"range div {FAN_IN}")).applyInArrow(composed(last < FAN_IN), _FRAGMENT)
        last //= FAN_IN
    return fragments.select("doc_id", *Alignment._fields)


def aligned(docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text_column: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``doc_id`` and the :class:`Alignment` of every row's text behind a space.

    Without tokens are texts that are null or empty, and those of which a tokenizer
    loses something (``whole`` is false).  Repeated rows and ids are aligned one by one.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    is_long = F.coalesce(F.octet_length("text") >= range_bytes, F.lit(False))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = process_aligner(a_path, b_path)
        nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        for batch in batches:
            for begin, end in slices(batch.column(1), SLICE_BYTES):
                text = pc.fill_null(batch.column(1).slice(begin, end - begin).cast(pa.large_string()), "")
                text = pc.if_else(pc.equal(text, nothing), nothing, pc.binary_join_element_wise(nothing, text, space))
                done = aligner.align(text)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), *done.columns], names=["doc_id", *done.schema.names])

    short = texts.where(~is_long).mapInArrow(found, f"doc_id bigint, {_MEASURES}")
    every = short.unionByName(_aligned_by_ranges(texts.where(is_long), a_path, b_path, range_bytes))
    nothing = {"groups": F.lit("")} | dict.fromkeys(["pairs", "times"], F.array().cast("array<bigint>"))
    return every.select("doc_id", *(F.when(F.col("whole"), F.col(x)).otherwise(nothing.get(x, F.lit(0))).alias(x) for x in Alignment._fields[:-1]), "whole")


def with_link_counts(alignments: DataFrame, b_size: int) -> DataFrame:
    """``alignments`` without ``pairs`` and ``times`` but with ``n_links``, ``n_best`` and ``count_sum``.

    A pair counts as many documents as hold it.  ``count_sum`` adds the counts of a
    document's links up, and ``n_best`` tells how many links have the highest count that
    their token of the first tokenizer has with any.  ``b_size`` is the size of the second
    one's vocabulary.
    """
    rows = stored(alignments.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.expr(f"pair div {b_size}")))  # at most b_size rows each
    counts = stored(counts.select("pair", "documents", (F.col("documents") == highest).alias("best")), "link-counts")
    links = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    shares = counts.count() // COUNTS_PER_BROADCAST + 1
    sums = []
    for share in range(shares):  # each is small enough to go to all tasks, so links needn't be shuffled
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(shares)) == share)
        sums.append(links.join(F.broadcast(part), "pair").groupBy("_row").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    added = ["n_links", "n_best", "count_sum"]
    total = reduce(DataFrame.unionByName, sums).groupBy("_row").agg(*(F.sum(x).alias(x) for x in added))
    return rows.drop("pairs", "times").join(total, "_row", "left").drop("_row").fillna(0, added)


def vocabulary_size(b_path: str) -> int:
    """How many tokens a sentencepiece model has."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=b_path).vocab_size()

"""Drops lines that many documents repeat, keeping each in one document.

Only hashes of lines travel: they are range-partitioned and sorted by hash and
document, a single pass over each partition finds the first occurrence of every
line, and what comes back is a compressed bitmap per document that tells which
of its lines stay.  A line that a third of all documents hold costs a few rows
per batch, because a batch settles all but one of its own copies on the spot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.storage import stored
from thermocline.llm.textbytes import NOT_SPACE, runs, slices, span_hashes, text_bytes

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
NO_ID = -(1 << 63)

_KEY = ["hash_1", "hash_2", "doc", "text_hash"]
_LINES = "hash_1 bigint, hash_2 bigint, doc bigint, text_hash bigint, lines array<int>"


def _line_keys(texts: pa.Array, min_characters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, line number and two hashes of every line that is long enough.

    A line counts without the white space at its ends and with A-Z in lower case.
    """
    data, borders = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    row = np.searchsorted(borders, breaks, "right") - 1
    starts = np.sort(np.concatenate([borders[:-1], breaks + 1]), kind="stable")
    counts = np.bincount(row, minlength=len(texts)) + 1
    row = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first, last, _ = runs(NOT_SPACE[data], borders)
    at = np.searchsorted(first, np.append(starts, len(data)))
    filled = at[:-1] < at[1:]
    row, number, begin, end = row[filled], number[filled], first[at[:-1][filled]], last[at[1:][filled] - 1]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = characters[end] - characters[begin] >= min_characters
    begin, end = begin[long], end[long]
    return row[long], number[long], *(span_hashes(data, begin, end, True, seed).view(np.int64) for seed in (1, 2))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table's row differs from the one before; the first one does."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for x in columns:
        out[1:] |= x[1:] != x[:-1]
    return out


def line_occurrences(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per document and different line of it: hashes, line numbers, and what is known so far.

    ``docs`` has ``doc``, ``text_hash`` and ``text``.  If one batch holds a line in
    enough documents, all but the largest ``doc`` are marked ``settled`` (they lose
    the line) and that one stands for ``weight`` documents.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for begin, end in slices(batch.column(2)):
                row, number, one, two = _line_keys(batch.column(2).slice(begin, end - begin), min_characters)
                doc, text = ids[begin:end][row], texts[begin:end][row]
                order = np.lexsort((number, text, doc, two, one))
                one, two, doc, text, number = (x[order] for x in (one, two, doc, text, number))
                starts = np.flatnonzero(_changes(one, two, doc, text))
                lines = pa.ListArray.from_arrays(np.append(starts, len(number)).astype(np.int32), pa.array(number, pa.int32()))
                one, two, doc, text = (x[starts] for x in (one, two, doc, text))
                keys = np.flatnonzero(_changes(one, two))
                documents = np.diff(np.append(keys, len(one)))
                weight = np.ones(len(one), np.int32)
                many = documents >= min_documents
                settled = np.repeat(many, documents)
                last = (keys + documents - 1)[many]
                settled[last], weight[last] = False, min_documents
                yield pa.RecordBatch.from_arrays([*map(pa.array, (one, two, doc, text)), lines, pa.array(weight), pa.array(settled)],
                                                 names=[*_KEY, "lines", "weight", "settled"])

    return docs.select("doc", "text_hash", "text").mapInArrow(found, f"{_LINES}, weight int, settled boolean")


def _later_occurrences(min_documents: int):
    """A pass over rows sorted by line and falling document: those that lose the line.

    The first row of a line keeps it.  The others lose it if the line's rows stand
    for enough documents; that shows within ``min_documents`` rows, so only as many
    are held back between batches.
    """

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, decided = [], 0, 0  # rows held back; rows of the first one's line before it; how many of them are judged
        for batch in chain(batches, [None]):
            parts = [*held, *([] if batch is None else [batch])]
            if not parts:
                continue
            rows = pa.Table.from_batches(parts)
            new = _changes(*(rows[c].to_numpy() for c in _KEY))
            rows = rows.filter(pa.array(new))  # repeated rows are one document
            start = np.flatnonzero(_changes(*(rows[c].to_numpy() for c in _KEY[:2])))
            size = np.diff(np.append(start, rows.num_rows))
            earlier = np.where(start == 0, before, 0)
            index = np.arange(rows.num_rows) + np.repeat(earlier - start, size)
            weight = np.concatenate([[0], np.cumsum(rows["weight"].to_numpy().astype(np.int64))])
            documents = np.repeat(weight[start + size] - weight[start] + earlier, size)
            ready = rows.num_rows if batch is None else max(decided, rows.num_rows - min_documents)
            lost = (index > 0) & (documents >= min_documents)
            lost[:decided] = lost[ready:] = False
            yield from rows.filter(pa.array(lost)).select(["doc", "text_hash", "lines"]).to_batches()
            first = max(0, ready - min_documents)
            held, decided = rows.slice(first).to_batches(), ready - first
            before = int(index[first]) if first < len(index) else 0

    return passed


def _document_key(id_column: str, text_column: str) -> list[Column]:
    return [F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text_column).alias("text_hash")]


def line_bitmaps(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc``, ``text_hash`` and ``keep`` for every document that loses a line.

    ``keep`` is a compressed bitmap: bit i tells whether line i stays, and lines
    beyond its end stay.  :func:`kept_lines` reads it.
    """
    keyed = docs.select(*_document_key(id_column, text_column), F.col(text_column).alias("text"))
    rows = stored(line_occurrences(keyed, min_characters, min_documents), "lines")
    by_line = rows.where("not settled").drop("settled").repartitionByRange("hash_1", "hash_2")
    # Of a repeated row, the copy that stands for the most documents comes first and counts.
    by_line = by_line.sortWithinPartitions("hash_1", "hash_2", F.desc("doc"), F.desc("text_hash"), F.desc("weight"))
    later = by_line.mapInArrow(_later_occurrences(min_documents), "doc bigint, text_hash bigint, lines array<int>")
    lost = rows.where("settled").select(*later.columns).unionByName(later)
    lost = lost.groupBy("doc", "text_hash").agg(F.flatten(F.collect_list("lines")).alias("lines"))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines in batch.column("lines"):
                lines = lines.values.to_numpy()
                keep = np.ones(int(lines.max()) // 8 * 8 + 8, bool)
                keep[lines] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(maps, pa.binary())], names=["doc", "text_hash", "keep"])

    return lost.mapInArrow(bitmaps, "doc bigint, text_hash bigint, keep binary")


def kept_lines(lines: list[str], bitmap: bytes | None) -> list[str]:
    """The lines that a document's bitmap keeps; without one, all."""
    if bitmap is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
    return [x for x, stays in zip(lines, keep, strict=False) if stays] + lines[len(keep):]


def drop_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold, but for one document each.

    That document is the one with the largest id (a null id is the smallest; equal
    ids with different texts are different documents).  Lines compare without white
    space at their ends and with A-Z in lower case; shorter ones than
    ``min_characters`` always stay.  Adds ``n_lines`` before and ``n_dropped``, and
    replaces columns of these names.  A null text becomes an empty one, which is one
    empty line.  Repeated rows are one document and all stay.
    """
    bitmaps = line_bitmaps(docs, min_characters, min_documents, id_column, text_column)
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(F.struct(*others).alias("row"), *_document_key(id_column, text_column)).join(bitmaps, ["doc", "text_hash"], "left")

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def rewritten(texts: pd.Series, keep: pd.Series) -> pd.DataFrame:
        out = []
        for text, bitmap in zip(texts, keep, strict=True):
            lines = (text or "").split("\n")
            left = kept_lines(lines, bitmap)
            out.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    done = joined.select("row", rewritten(F.col("row").getField(text_column), "keep").alias("new"))
    return done.select(*(F.col("new.text").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in others),
                       "new.n_lines", "new.n_dropped")

"""Whole-batch text scanning on the byte buffers of Arrow string columns.

Words and their hashes are found with numpy over all texts of a batch at once,
so no Python object is made per word.  Temporary arrays stay bounded however
long one text is: hashing works through the bytes in blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# From this length on different spans could share a sum of powers modulo 2**64 whatever the seed.
DIGESTED_BYTES = 256

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def byte_table(members: bytes) -> np.ndarray:
    """A truth table over byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_table(WHITE_SPACE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SEED_STEP = 0xD1B54A32D192ED03


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 text borders; null reads as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[borders[0]:borders[-1]], borders - borders[0]


def runs(inside: np.ndarray, borders: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross a text border.

    ``cuts`` marks bytes that start a run of their own even inside another run.

    Returns the runs' starts and ends (exclusive), and n + 1 positions that
    delimit each text's runs.
    """
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(borders), np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if cuts is not None:
        first |= cuts & inside
        last[:-1] |= cuts[1:] & inside[:-1]
    filled = borders[:-1] < borders[1:]
    begin, end = borders[:-1][filled], borders[1:][filled] - 1
    first[begin] = inside[begin]
    last[end] = inside[end]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, borders)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.table[0]) < count:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        both = []
        for base in (_MULTIPLIER, inverse):
            factors = np.full(count, base, np.uint64)
            factors[0] = 1
            both.append(np.multiply.accumulate(factors))
        _powers.table = tuple(both)
    return _powers.table


_powers.table = (np.zeros(0, np.uint64),) * 2


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are sorted and disjoint.

    With ``lower`` the ASCII capitals count as small letters.  Different seeds
    give independent hashes.  Short spans are summed up all at once; long ones
    are digested one by one.
    """
    out = np.empty(len(starts), np.uint64)
    codes, at = mix(_BYTE_CODES ^ np.uint64(seed * _SEED_STEP % (1 << 64))) if seed else _BYTE_CODES, 0
    codes = codes[_LOWER] if lower else codes
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        begin, end = int(starts[at]), int(ends[to - 1])
        power, inverse = _powers(max(end - begin, min(BLOCK_BYTES, len(data))) + 1)
        total = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(codes[data[begin:end]] * power[:end - begin], out=total[1:])
        first, last = starts[at:to] - begin, ends[at:to] - begin
        out[at:to] = (total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)
        at = to
    out = mix(out)
    for i in np.flatnonzero(ends - starts >= DIGESTED_BYTES).tolist():
        span = data[starts[i]:ends[i]]
        span = _LOWER[span].astype(np.uint8) if lower else span
        out[i] = int.from_bytes(hashlib.blake2b(span.tobytes(), digest_size=8, salt=seed.to_bytes(8, "little")).digest(), "little")
    return out


def slices(texts: pa.Array, most_bytes: int = 2 * BLOCK_BYTES) -> list[tuple[int, int]]:
    """Row ranges of a column that hold about ``most_bytes`` of text each (one row at least)."""
    _, borders = text_bytes(texts)
    out, at = [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + most_bytes, "right")) - 1)
        out.append((at, min(to, len(texts))))
        at = to
    return out

"""Groups documents that share most of their wording.

Every text becomes a fixed-size similarity sketch: its shingles are thrown into
the sketch's bins in rounds of fresh hashes until every bin is filled, which
takes time close to the number of shingles and keeps the estimates concentrated.
Documents that agree on a band of bins meet in a bucket, the sketches drop the
pairs that are clearly apart, and the full shingle sets decide about the rest.
Equal texts meet once: their smallest id stands for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.llm.storage import stored
from thermocline.llm.textbytes import NOT_SPACE, mix, runs, slices, span_hashes, text_bytes
from thermocline.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
PERCENT = 75

BANDS, BAND_BINS = 32, 5
BINS = BANDS * BAND_BINS
# Two texts at the threshold agree on a smaller share of bins only if they are four standard deviations off.
CLEARLY_APART = 0.6
# Larger buckets are compared in blocks of about so many texts.
LARGE_BUCKET = 4096
ID_HASHES = 1 << 20

_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's different shingles as sorted hashes.

    A shingle is five words in a row, A-Z in lower case; a text with fewer words
    is one shingle, and one without words has none.
    """
    for at, to in slices(texts):
        data, borders = text_bytes(texts.slice(at, to - at))
        first, last, words = runs(NOT_SPACE[data], borders)
        hashes = span_hashes(data, first, last, lower=True)
        rows = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
        for i in range(SHINGLE_WORDS):
            rows = rows * _FACTOR + hashes[i:i + len(rows)]
        rows = mix(rows)
        for begin, end in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
            if end - begin >= SHINGLE_WORDS:
                yield np.unique(rows[begin:end - SHINGLE_WORDS + 1])
            else:
                whole = np.full(min(1, end - begin), end - begin, np.uint64)
                for word in hashes[begin:end]:
                    whole = mix(whole * _FACTOR + word)
                yield whole


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The values of all bins for a non-empty set of hashes.

    Two sets agree on a bin with a probability equal to their Jaccard similarity.
    In each round every shingle falls into a random bin, where the smallest hash of
    the first round that reaches the bin stays.  After as many rounds as there are
    bins, each bin left takes the smallest of all hashes of a round of its own.
    """
    out, empty, turn = np.zeros(BINS, np.uint64), np.ones(BINS, bool), 0
    while turn < BINS and empty.any():
        rounds = min(BINS - turn, max(1, 1024 // len(shingles)))
        hashes = np.sort(mix(shingles ^ _SEEDS[turn:turn + rounds, None]), axis=1)[::-1, ::-1].ravel()
        bins = ((hashes & _LOW) * np.uint64(BINS) >> _HALF).astype(np.int64)
        found, reached = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
        found[bins] = hashes  # the last one written stays: the first round's smallest
        reached[bins] = True
        out = np.where(empty & reached, found, out)
        empty &= ~reached
        turn += rounds
    for i in np.flatnonzero(empty):
        out[i] = mix(shingles ^ _SEEDS[BINS + i]).min()
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``doc`` and ``text``: set size and fingerprint, a hash per band, and a byte per bin."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(1)):
                if not len(shingles):
                    rows.append((0, 0, 0, [], b""))
                    continue
                bins = sketch(shingles)
                bands = number
                for part in bins.reshape(BANDS, BAND_BINS).T:
                    bands = mix(bands * _FACTOR + part)
                one, two = (int(mix(shingles ^ seed).sum().view(np.int64)) for seed in _SEEDS[:2])
                rows.append((len(shingles), one, two, bands.view(np.int64), mix(bins).astype(np.uint8).tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=["doc", "n_shingles", "set_1", "set_2", "bands", "bins"])

    return docs.select("doc", "text").mapInArrow(sketched, "doc bigint, n_shingles bigint, set_1 bigint, set_2 bigint, bands array<bigint>, bins binary")


def alike_blocks(bins: np.ndarray, start: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """For each row from ``start`` on its number and the share of bins on which it agrees with every earlier row."""
    block = max(1, (1 << 22) // (BINS * len(bins)))
    for at in range(start, len(bins), block):
        alike = (bins[at:at + block, None, :] == bins[None, :at + block, :]).mean(axis=2)
        yield from ((at + i, shares[:at + i]) for i, shares in enumerate(alike))


def nearest_pairs(docs: np.ndarray, bins: np.ndarray) -> list[tuple[int, int]]:
    """Each document of a bucket with the most alike earlier one, if they aren't clearly apart."""
    return [(int(docs[shares.argmax()]), int(docs[row])) for row, shares in alike_blocks(bins) if row and shares.max() >= CLEARLY_APART]


def largest_first(group: np.ndarray) -> tuple[np.ndarray, int]:
    """An order of the rows that begins with the largest group, and that group's size."""
    names, sizes = np.unique(group, return_counts=True)
    return np.argsort(group != names[sizes.argmax()], kind="stable"), int(sizes.max())


def open_rows(bins: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which documents of a bucket have one of another group that isn't clearly apart."""
    order, start = largest_first(group)
    group, found, out = group[order], np.zeros(len(group), bool), np.zeros(len(group), bool)
    for row, shares in alike_blocks(bins[order], start):
        other = (shares >= CLEARLY_APART) & (group[:row] != group[row])
        found[:row] |= other
        found[row] |= other.any()
    out[order] = found
    return out


def missing_links(docs: np.ndarray, bins: np.ndarray, group: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the groups of a bucket, by the full sets of all pairs that aren't clearly apart.

    One link joins two groups, so there are fewer links than documents.
    """
    order, start = largest_first(group)
    docs, group, sets = docs[order], group[order], [sets[i] for i in order]
    links, sizes = [], np.array([len(x) for x in sets])
    for row, shares in alike_blocks(bins[order], start):
        other = np.flatnonzero((shares >= CLEARLY_APART) & (group[:row] != group[row]))
        if not len(other):
            continue
        own, rest = sets[row], np.concatenate([sets[i] for i in other])
        shared = np.add.reduceat(own[np.minimum(np.searchsorted(own, rest), len(own) - 1)] == rest, np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
        for i in other[100 * shared >= percent * (len(own) + sizes[other] - shared)]:
            if group[i] != group[row]:
                links.append((int(docs[i]), int(docs[row])))
                group[group == group[i]] = group[row]
    return links


def _blocks(size: Column) -> Column:
    return F.ceil(size / LARGE_BUCKET)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``bucket``, its ``size``, ``doc`` and ``bins`` of all texts that agree with another one on a band.

    ``texts`` has the sketches of different texts.  Large buckets are counted ahead, so
    that their texts are dealt to blocks and none of them goes through one task.
    """
    met = texts.select("doc", F.explode("bands").alias("bucket"))
    large = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") > LARGE_BUCKET)
    met = met.join(bounded_broadcast(stored(large, "large")), "bucket", "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("doc", "bucket"), _blocks(F.col("all"))), F.lit(0)))
    met = met.withColumn("size", F.coalesce("all", F.count(F.lit(1)).over(Window.partitionBy("bucket", "block")))).where("size > 1")
    return met.join(texts.select("doc", "bins"), "doc").select("bucket", "size", "doc", "bins")


def crossed(rows: DataFrame) -> DataFrame:
    """``rows`` with large buckets divided so that all texts of different groups still meet.

    In each large bucket the texts outside its largest group are dealt to blocks, and
    so is that group.  Each block of the others meets all blocks; those of the largest
    group don't meet each other, because their texts are linked already.
    """
    large = rows.where(F.col("size") > LARGE_BUCKET)
    groups = large.groupBy("bucket", "smallest").agg(F.count(F.lit(1)).alias("n"))
    sides = groups.groupBy("bucket").agg(F.max(F.struct("n", "smallest")).alias("main"), F.sum("n").alias("all")).where("all > main.n") \
        .select("bucket", F.col("main.smallest").alias("main"), _blocks(F.col("main.n")).alias("main_blocks"), _blocks(F.col("all") - F.col("main.n")).alias("other_blocks"))
    is_main = F.col("smallest") == F.col("main")
    own = F.pmod(F.xxhash64("doc", "bucket"), F.when(is_main, F.col("main_blocks")).otherwise(F.col("other_blocks")))
    every = lambda blocks, cell: F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1), cell)
    with_main = every("main_blocks", lambda i: F.xxhash64("bucket", F.lit("main"), i, "own"))
    with_others = every("other_blocks", lambda i: F.xxhash64("bucket", F.lit("others"), F.least(i, "own"), F.greatest(i, "own")))
    cells = F.when(is_main, every("other_blocks", lambda i: F.xxhash64("bucket", F.lit("main"), "own", i))).otherwise(F.concat(with_main, with_others))
    columns = ["doc", "smallest", "bins"]
    divided = large.join(bounded_broadcast(stored(sides, "sides")), "bucket").withColumn("own", own).select(F.explode(cells).alias("bucket"), *columns)
    return rows.where(F.col("size") <= LARGE_BUCKET).select("bucket", *columns).unionByName(divided)


def each_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one bucket after the other, from batches sorted by bucket; single rows are left out."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        parts = [*held, *([] if batch is None else [batch])]
        if not parts:
            continue
        rows = pa.Table.from_batches(parts)
        bucket = rows["bucket"].to_numpy()
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(starts[1:], len(bucket))
        if batch is not None:  # the last bucket may go on
            held = rows.slice(int(starts[-1])).to_batches()
            starts, ends = starts[:-1], ends[:-1]
        yield from (rows.slice(s, e - s) for s, e in zip(starts.tolist(), ends.tolist(), strict=True) if e - s > 1)


def _bins(bucket: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["bins"].to_pylist()), np.uint8).reshape(-1, BINS)


def _links(found: Iterator[list[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
    """Different pairs, the smaller id first, in batches."""
    pairs: set[tuple[int, int]] = set()
    for some in chain(found, [None]):
        pairs |= {(min(x), max(x)) for x in some or ()}
        if pairs and (some is None or len(pairs) >= 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*sorted(pairs), strict=True)], names=["a", "b"])
            pairs.clear()


def by_bucket(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket", F.xxhash64("doc"))


def likely_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of texts that are probably linked, at most one per text and bucket.

    Texts of a large bucket are compared inside blocks, which differ from bucket to bucket.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _links(nearest_pairs(x["doc"].to_numpy(), _bins(x)) for x in each_bucket(batches))

    block = F.pmod(F.xxhash64("doc", "bucket"), _blocks(F.col("size")))
    dealt = buckets.select(F.when(F.col("size") > LARGE_BUCKET, F.xxhash64("bucket", block)).otherwise(F.col("bucket")).alias("bucket"), "doc", "bins")
    return by_bucket(dealt).mapInArrow(paired, "a bigint, b bigint").distinct()


def remaining_links(buckets: DataFrame, groups: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The links that join groups further, after all pairs in the buckets that may hold one are compared.

    ``groups`` has the smallest id of each ``doc``'s group; other texts are alone.
    The full sets are read for those texts only that such a pair is about.
    """

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in each_bucket(batches):
            yield from bucket.filter(pa.array(open_rows(_bins(bucket), bucket["smallest"].to_numpy()))).to_batches()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array([x.tobytes() for x in shingle_sets(batch.column("text"))], pa.binary())], names=["doc", "shingles"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _links(missing_links(x["doc"].to_numpy(), _bins(x), x["smallest"].to_numpy(), [np.frombuffer(s, np.uint64) for s in x["shingles"].to_pylist()], percent)
                          for x in each_bucket(batches))

    rows = crossed(buckets.join(groups, "doc", "left").select("bucket", "size", "doc", F.coalesce("smallest", "doc").alias("smallest"), "bins"))
    rows = stored(by_bucket(rows).mapInArrow(opened, rows.schema), "open")
    full = texts_of(rows.select("doc"), docs).join(rows.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]).mapInArrow(sets, "doc bigint, shingles binary")
    return by_bucket(rows.join(full, "doc")).select(*rows.columns, "shingles").mapInArrow(linked, "a bigint, b bigint").distinct()


def texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc`` and ``text`` of the wanted ids and of few others.

    The hashes of the wanted ids are broadcast; there can't be more than ``ID_HASHES``.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(ID_HASHES)).alias("place")
    return docs.select("doc", "text", place).join(F.broadcast(wanted.select(place).distinct()), "place", "left_semi").select("doc", "text")


def near_duplicates(one: pa.Array, two: pa.Array, percent: int = PERCENT) -> np.ndarray:
    """Which texts of two columns share at least ``percent`` of their shingles, by the full sets."""
    out = []
    for a, b in zip(shingle_sets(one), shingle_sets(two), strict=True):
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
    return np.array(out, bool)


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs whose texts in ``docs`` (``doc``, ``text``) are near duplicates."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")), docs)
    both = pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = near_duplicates(batch.column("text_a"), batch.column("text_b"), percent)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(checked, "a bigint, b bigint")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``doc`` and the smallest id that links lead to, for every id in ``links`` (``a``, ``b``).

    Each turn hangs every id's larger neighbours, then its smaller ones, on the
    smallest it knows, until each group is a star around its smallest id.
    """
    edges, before = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("smallest"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "links")


def linked_groups(texts: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc`` and the smallest id that links lead to, for all linked ones of the different ``texts`` (sketches) in ``docs``."""
    buckets = stored(shared_buckets(texts), "buckets")
    links = stored(confirmed(stored(likely_pairs(buckets), "pairs"), docs, percent), "confirmed")
    more = remaining_links(buckets, smallest_reachable(links), docs, percent)
    return smallest_reachable(links.unionByName(more))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets overlap in at least ``percent``
    of their union; ``component_id`` is the smallest id that links lead to, and the
    document with that id is the one ``kept``.  A null text or one without words is
    linked with nothing.  Repeated rows get equal results.  A row without an id is
    kept, is linked with nothing and has no component.
    """
    named = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    known = stored(sketches(named), "sketches")
    same = known.where("n_shingles > 0 and doc is not null").groupBy("set_1", "set_2").agg(F.min("doc").alias("first"))
    same = stored(same, "texts")
    texts = known.join(same, ["set_1", "set_2"]).where("doc = first").dropDuplicates(["doc"]).select("doc", "bands", "bins")
    groups = linked_groups(texts, named.where("doc is not null"), percent)
    found = known.select("doc", "n_shingles", "set_1", "set_2").join(same, ["set_1", "set_2"], "left").withColumn("first", F.when(F.col("doc").isNotNull(), F.coalesce("first", "doc")))
    found = found.join(groups.withColumnRenamed("doc", "first"), "first", "left").withColumn("component_id", F.coalesce("smallest", "first"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", "component_id", (F.col("doc").isNull() | (F.col("doc") == F.col("component_id"))).alias("kept"))

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from thermocline.llm import line_dedup, near_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_repeated_lines_stay_in_the_last_document(documents, texts):
    lines = [(text or "").split("\n") for text in texts]
    keys = [[lower(x.strip(" \t\n\v\f\r")) for x in some] for some in lines]
    holders = defaultdict(set)
    # The first text occurs three times; its copies are documents of their own.
    for i, some in enumerate(keys):
        for key in some:
            holders[key].add(i)
    expected = {i: "\n".join(line for line, key in zip(lines[i], keys[i], strict=True)
                             if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i) for i in range(len(texts))}
    rows = line_dedup.drop_repeated_lines(documents).collect()
    assert {r.doc_id: r.text for r in rows} == expected
    assert all(r.n_lines == len(lines[r.doc_id]) and r.source == [None, "a", "b", "a", "c", ""][r.doc_id % 6] for r in rows)
    assert sum(r.n_dropped for r in rows) > 10


def test_repeated_rows_count_as_one_document(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(1, line), (1, line), (1, line), (2, line), (None, "other")], "doc_id bigint, text string")
    assert line_dedup.drop_repeated_lines(docs).agg(F.sum("n_dropped")).first()[0] == 0
    more = docs.unionByName(spark.createDataFrame([(3, line)], "doc_id bigint, text string"))
    kept = {(r.doc_id, r.n_dropped) for r in line_dedup.drop_repeated_lines(more).collect()}
    assert kept == {(1, 1), (2, 1), (3, 0), (None, 0)}


def test_a_repeated_row_stands_for_the_documents_of_its_batch(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(i, line) for i in (1, 2, 3)], "doc_id bigint, text string").coalesce(1)
    for other in ([(3, line), (5, line)], [(5, line), (3, line)]):
        more = docs.unionByName(spark.createDataFrame(other, "doc_id bigint, text string").coalesce(1))
        kept = sorted((r.doc_id, r.n_dropped) for r in line_dedup.drop_repeated_lines(more).collect())
        assert kept == [(1, 1), (2, 1), (3, 1), (3, 1), (5, 0)]


def test_long_lines_of_two_letters_stay_different(spark):
    # Lines whose sums of powers modulo 2**64 are equal for every base, made up for the test.
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    two = one.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, one), (2, one), (3, two)], "doc_id bigint, text string")
    assert line_dedup.drop_repeated_lines(docs).agg(F.sum("n_dropped")).first()[0] == 0


def test_a_line_in_every_document_is_settled_across_batches(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same line in every document").alias("text")).repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        left = line_dedup.drop_repeated_lines(docs).where("n_dropped = 0").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.doc_id for r in left] == [2999]


def shingles(text: str | None) -> set:
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force_groups(texts) -> dict[int, int]:
    sets, group = [shingles(x) for x in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and two and 100 * len(one & two) >= 75 * len(one | two):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if x == old else x for x in group]
    return dict(enumerate(group))


def test_near_duplicates_equal_brute_force(documents, texts):
    rows = near_dedup.near_duplicate_groups(documents).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force_groups(texts)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_shared_band_links_texts_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LARGE_BUCKET", 5)
    words = lambda i: [f"w{i}x{j}" for j in range(60)]
    texts = [" ".join([*words(i // 2), f"end{i}"]) for i in range(30)] + [" ".join([*words(99), f"end{i}"]) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc bigint, text string")
    one_band = near_dedup.sketches(docs).withColumn("bands", F.array(F.lit(7).cast("bigint"), F.col("doc") + 100))
    found = {r.doc: r.smallest for r in near_dedup.linked_groups(one_band, docs).collect()}
    assert {i: found.get(i, i) for i in range(len(texts))} == brute_force_groups(texts)


def test_no_task_compares_a_large_bucket_whole(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LARGE_BUCKET", 50)
    bins = F.lit(bytes(near_dedup.BINS))
    texts = spark.range(1000).select(F.col("id").alias("doc"), F.array(F.lit(7).cast("bigint")).alias("bands"), bins.alias("bins"))
    buckets = near_dedup.shared_buckets(texts)
    assert {tuple(r) for r in buckets.select("bucket", "size").distinct().collect()} == {(7, 1000)}
    alone = F.when(F.col("doc") < 10, F.col("doc")).otherwise(10).alias("smallest")
    cells = near_dedup.crossed(buckets.select("bucket", "size", "doc", alone, "bins")).groupBy("bucket").count().collect()
    assert max(r["count"] for r in cells) < 150 and sum(r["count"] for r in cells) < 1500


def test_large_buckets_equal_brute_force(documents, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "LARGE_BUCKET", 3)
    rows = near_dedup.near_duplicate_groups(documents).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force_groups(texts)


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(0)
    for size in (1, 3, 40, 800):
        hashes = draw.integers(1, 2**63, 3 * size).astype(np.uint64)
        one, two = np.sort(hashes[:2 * size]), np.sort(hashes[size:])
        assert (near_dedup.sketch(one) == near_dedup.sketch(one)).all()
        assert abs((near_dedup.sketch(one) == near_dedup.sketch(two)).mean() - 1 / 3) < 0.2


def test_chains_reach_their_smallest_id(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 70), (80, 90)], "a bigint, b bigint")
    found = {r.doc: r.smallest for r in near_dedup.smallest_reachable(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 80: 70, 90: 70}


def test_no_documents(no_documents):
    assert near_dedup.near_duplicate_groups(no_documents).count() == 0
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_rows_without_an_id_are_linked_with_nothing(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (7, text)], "doc_id bigint, text string")
    rows = near_dedup.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (0, 0, True), (4, 4, True), (7, 4, False)]

from collections import Counter
import zlib

import pytest
from pyspark.sql import functions as F

from thermocline.llm import queries, sharding


def test_every_row_has_a_place(documents, no_documents, texts):
    rows = sharding.placed(documents.union(documents.where("doc_id < 3")), [1.0] * 5).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data), zlib.crc32(data)) and 0 <= r.shard < 5 and r.grown_shard in (r.shard, 5)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == [*range(n)]
    assert sharding.placed(no_documents, [1.0]).count() == 0


def test_one_group_of_rows_after_the_other(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUP_BITS", 3)
    rows = sharding.placed(spark.range(0, 1000, 1, 3).selectExpr("id doc_id", "'' text"), [1.0, 2.0]).collect()
    for shard in (0, 1):
        own = sorted((r.doc_id, r.slot) for r in rows if r.shard == shard)
        assert [slot for _, slot in own] == [*range(len(own))]


def test_weights_are_met_and_few_records_move(spark):
    n, weights = 60_000, [1.0, 3.0, 0.0, 2.0]
    more, fewer = [*weights, 2.0], [1.0, 3.0, 0.0, 0.0]
    keys = [F.col("id")]
    rows = spark.range(n).select(*(sharding.shard_of(keys, x).alias(name) for name, x in (("now", weights), ("more", more), ("fewer", fewer)))).collect()
    share = Counter(r.now for r in rows)
    assert share.keys() == {0, 1, 3} and all(abs(share[i] - n * x / 6) <= 5 * (n / 6) ** 0.5 * x for i, x in enumerate(weights))
    assert all(r.more in (r.now, 4) for r in rows) and abs(sum(r.more == 4 for r in rows) - n / 4) < 600
    assert all(r.fewer == r.now for r in rows if r.now != 3)
    with pytest.raises(ValueError):
        sharding.shard_of(keys, [0.0])


def test_records_without_a_key_go_by_their_text(spark):
    rows = spark.range(500).selectExpr("cast(null as bigint) doc_id", "concat('text ', id) text")
    assert {r.shard for r in sharding.placed(rows, [1.0] * 4).collect()} == {0, 1, 2, 3}


def test_shards_are_written_whole(spark, documents, tmp_path):
    folder = f"{tmp_path}/shards"
    sharding.write_shards(documents.withColumn("shard", F.lit("other")), folder, [1.0] * 3, files_per_shard=2)
    found = spark.read.parquet(folder)
    expected = {(r.doc_id, r.shard) for r in sharding.placed(documents, [1.0] * 3).collect()}
    assert {(r.doc_id, r.shard) for r in found.collect()} == expected
    assert sorted(found.drop("shard").select(documents.columns).collect(), key=str) == sorted(documents.collect(), key=str)


def test_sizes_of_documents_count_their_records(spark, documents, texts, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.sharded_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((text or "").encode()) + 8 for i, text in enumerate(texts)}

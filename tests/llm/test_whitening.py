import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm import whitening


def by_hand(x: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:components]
    return centred @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


@pytest.mark.parametrize(("numbers", "per_task"), [(1 << 17, 8), (70, 2)])
def test_whitened_vectors_equal_those_by_hand(spark, monkeypatch, numbers, per_task):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", numbers)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", per_task)
    draw = np.random.default_rng(1)
    x = np.floor(64 * draw.normal(size=(203, 6)) @ draw.normal(size=(6, 6))).astype(int) + 1_000_000
    odd = [(900, None), (901, []), (902, [1, None, 1, 1, 1, 1]), (903, [7, 7])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, whitened array<bigint>").repartition(3)
    found = whitening.whiten(df, F.col("whitened"), ["vec_id"], 4)
    expected, explained = by_hand(x.astype(float), 4)
    rows = {r.vec_id: r.whitened for r in found.rows.collect()}
    assert rows.keys() == {*range(203)} and (found.count, found.sums) == (203, x.sum(0).tolist())
    exact = {r.vec_id: int(r.deviation) for r in found.rows.collect()}
    assert exact == {i: sum((203 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(0))) for i, v in enumerate(x)}
    own = np.array([rows[i] for i in range(203)])
    signs = np.sign((own * expected).sum(0))
    assert np.allclose(own * signs, expected, rtol=0, atol=1e-9) and found.explained == pytest.approx(explained, rel=1e-9)
    assert found.identity_error < 1e-9


def test_vectors_without_variance(spark):
    flat = spark.createDataFrame([(i % 2, [1.5, 2.5, float(i)]) for i in range(4)], "vec_id bigint, embedding array<double>")
    found = whitening.whiten(flat, F.col("embedding"), ["vec_id"])
    assert len(found.explained) == 1 and found.explained[0] == pytest.approx(1) and sorted(r.vec_id for r in found.rows.collect()) == [0, 0, 1, 1]
    for few in (flat.where("embedding[2] = 1"), flat.limit(0), flat.select("vec_id", F.array(F.lit(float("nan"))).alias("embedding"))):
        found = whitening.whiten(few, F.col("embedding"), ["vec_id"])
        assert found.explained == [] and found.rows.count() == 0

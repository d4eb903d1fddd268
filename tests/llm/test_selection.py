import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm import exact_topk, mixing, toxicity, warc


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = {i: np.float32(draw.normal(size=20)) for i in range(300)}
    vectors |= {300 + i: vectors[7] for i in range(20)}  # ties
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 20), (1150, [float("inf")] * 20), (None, [9.0] * 20)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumn("score", F.lit("other"))
    found = [tuple(r) for r in exact_topk.top_k(df, F.col("vec_id") % 50 == 0).collect()]
    whole, expected = {i: np.floor(256 * v.astype(float)).astype(int) for i, v in vectors.items()}, []
    for q in range(0, 320, 50):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(found) == expected
    assert exact_topk.top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_cells_are_merged(spark, monkeypatch):
    draw = np.random.default_rng(4)
    df = spark.createDataFrame([(i, [float(x) for x in draw.normal(size=9)]) for i in range(400)], "vec_id bigint, embedding array<float>")
    whole = exact_topk.top_k(df, F.col("vec_id") % 10 == 0).collect()
    monkeypatch.setattr(exact_topk, "CELL_CANDIDATES", 60)
    monkeypatch.setattr(exact_topk, "CELL_QUERIES", 11)
    assert sorted(exact_topk.top_k(df, F.col("vec_id") % 10 == 0).collect()) == sorted(whole)


def test_archives_round_trip(spark, tmp_path):
    html = {1: "<p>one</p>\r\n\r\n", 2: "ü" * 3_000_000, 3: "<p>one</p>\r\n\r\n", 4: None, 5: "", 6: "WARC/1.1\r\n\r\n", 9: "<p>one</p>\r\n\r\n"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.com/{i} a\r\nb", x, "other") for i, x in html.items()],
                                  "page_id bigint, url string, html string, refers_to string").repartition(2)
    index = warc.write_bundles(pages, f"file://{tmp_path}/bundles")
    records = {r.page_id: r for r in warc.read_bundles(index).collect()}
    assert records.keys() == html.keys()
    first = {1: None, 2: None, 3: 1, 4: None, 5: 4, 6: None, 9: 1}
    assert {i: r.refers_to for i, r in records.items()} == first
    for i, r in records.items():
        payload = (html[i] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert r.record_type == ("revisit" if first[i] else "response") and (r.payload is None if first[i] else bytes(r.payload) == payload)
    for place in index.collect():  # the index leads to each record without reading other frames
        data = warc.read_frame(place.bundle, place.frame_start, place.frame_bytes)
        row, end = warc.parse_record(data, place.offset)
        assert row[0] == place.page_id and end == place.offset + place.length
        assert (place.frame_start, place.frame_bytes) in warc.frames(place.bundle)
    assert warc.archived(spark, pages.limit(0)).count() == 0


def test_pages_with_repeated_and_missing_ids_are_all_archived(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (None, "a"), (None, "c"), (None, "c"), (7, None), (None, "")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").selectExpr("*", "cast(null as string) url")
    found = Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived(spark, pages).collect())
    digest = lambda x: warc.payload_digest(x.encode())
    assert found == {(1, digest("a"), "response", None): 1, (2, digest("a"), "revisit", 1): 1, (2, digest("b"), "response", None): 2,
                     (None, digest("a"), "revisit", 1): 1, (None, digest("c"), "response", None): 2, (7, digest(""), "response", None): 1, (None, digest(""), "revisit", 7): 1}


def test_folders_of_object_stores_open():
    assert warc.file_system("dbfs:/a/b")[1] == "/dbfs/a/b" and warc.file_system("file:///a/b")[1] == "/a/b"


def level_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares by weight; what exceeds a cap goes to the others, until none does."""
    out, open_ones = [0.0] * len(sizes), set(range(len(sizes)))
    while open_ones:
        rest = total - sum(out[i] for i in range(len(sizes)) if i not in open_ones)
        share = {i: rest * weights[i] / sum(weights[j] for j in open_ones) for i in open_ones}
        full = {i for i in open_ones if share[i] > most * sizes[i]}
        for i in full or open_ones:
            out[i] = most * sizes[i] if full else share[i]
        open_ones -= full or open_ones
    return out


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = {f"s{i:02}": draw.choice([0, 1, 50, 400, 9000]) for i in range(11)} | {None: 70}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), [3, 1, 2], 1.5, 2.0).collect()
    order = [*sorted(x for x in sizes if x), None]
    expected = level_targets([sizes[x] for x in order], [(3, 1, 2)[i % 3] for i in range(len(order))], 1.5 * sum(sizes.values()), 2.0)
    found = {r.source: r.target for r in rows}
    assert [found[x] for x in order] == pytest.approx(expected)


def test_mix_meets_its_targets(spark, documents, no_documents, texts):
    rows = mixing.mix(documents, [3, 1, 2]).collect()
    assert len(rows) == len(texts) and rows and {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in mixing.mix(documents, [3, 1, 2]).collect()}
    assert all(0 <= r.copies <= 2 and r.size == len((texts[r.doc_id] or "").split()) for r in rows)
    assert mixing.mix(no_documents, [3, 1, 2]).count() == 0
    draw = random.Random(1)
    many = spark.createDataFrame([(i, "w " * draw.randint(1, 60), draw.choice("aaaabc")) for i in range(3000)], "doc_id bigint, text string, source string")
    mixed = mixing.mix(many, [3, 1, 2]).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(mixed) == 3 and all(abs(r.taken - r.target) <= 60 for r in mixed)


def pareto_sample(sizes: list[int], draws: list[float], need: float) -> set[int]:
    """Scales square roots of sizes to probabilities by bisection, ranks by odds ratios and takes words up to the need."""
    weights = [2 ** (round(4 * math.log2(x ** 0.5)) / 4) for x in sizes]
    low, high = 0.0, 10.0
    for _ in range(200):
        scale = (low + high) / 2
        enough = sum(min(1, w * scale) * x for w, x in zip(weights, sizes, strict=True)) >= need
        low, high = (low, scale) if enough else (scale, high)
    odds = [math.inf if w * high >= 1 else w * high / (1 - w * high) for w in weights]
    taken, total = set(), 0
    rest = sorted(range(len(sizes)), key=lambda i: draws[i] / (1 - draws[i]) / odds[i])
    while rest and total + sizes[rest[0]] <= need:
        total += sizes[rest[0]]
        taken.add(rest.pop(0))
    gap = need - total
    last = min((i for i in rest if abs(sizes[i] - gap) < gap), key=lambda i: abs(sizes[i] - gap), default=None)
    return taken if last is None else taken | {last}


def test_mix_is_a_pareto_sample(spark):
    sizes = [1 + i * i % 97 for i in range(300)]
    docs = spark.createDataFrame([(i, "w " * x, "a") for i, x in enumerate(sizes)], "doc_id bigint, text string, source string")
    often, seeds = Counter(), range(5)
    for seed in seeds:
        draws = {r.doc_id: r.draw for r in docs.select("doc_id", mixing._draw("doc_id", "text", seed).alias("draw")).collect()}
        taken = {r.doc_id for r in mixing.mix(docs, [1], share=0.4, seed=seed).where("copies = 1").collect()}
        expected = pareto_sample(sizes, [draws[i] for i in range(300)], 0.4 * sum(sizes))
        assert len(taken ^ expected) <= 2  # ties for the last document may fall differently
        often.update(taken)
    long, short = ([often[i] / len(seeds) for i, x in enumerate(sizes) if (x > 50) == is_long] for is_long in (True, False))
    assert sum(long) / len(long) > 1.3 * sum(short) / len(short)


def test_repeated_rows_do_not_overshoot(spark):
    docs = spark.createDataFrame([(1, "w " * 10, "a")] * 30 + [(i, "w " * 9, "a") for i in range(2, 40)], "doc_id bigint, text string, source string")
    rows = mixing.mix(docs, [1], share=0.5).collect()
    assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= 300 and len({r.copies for r in rows if r.doc_id == 1}) == 1


def test_toxicity_on_held_out_texts(spark):
    # Invented prose; the insulting word is made up for the test.
    draw = random.Random(5)
    words = ["".join(draw.choice("abdeilnorst") for _ in range(6)) for _ in range(200)]
    rows = [(i, " ".join(["grumpflik"] * (i % 4 == 0) + [draw.choice(words) for _ in range(30)]), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, is_toxic int")
    labels = docs.select("doc_id", F.col("is_toxic").alias("toxic")).unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id bigint, toxic int"))
    scored = toxicity.score(docs, toxicity.toxicity_model(docs, labels)).where(toxicity.held_out()).collect()
    assert len(scored) > 100 and sum((r.toxicity >= toxicity.TOXIC_FROM) == bool(r.is_toxic) for r in scored) > 0.97 * len(scored)


def test_toxicity_without_examples(documents, no_documents, texts):
    labels = no_documents.selectExpr("doc_id", "cast(null as int) toxic")
    rows = toxicity.score(documents, toxicity.toxicity_model(documents, labels)).collect()
    assert len(rows) == len(texts) and {r.toxicity for r in rows} == {0.0}


def test_long_texts_have_the_ngrams_of_their_parts(monkeypatch):
    text = "".join(random.Random(2).choice("abcdefgh é") for _ in range(5000))
    whole = set(toxicity.ngram_buckets(text).tolist())
    monkeypatch.setattr(toxicity, "BLOCK_CHARACTERS", 700)
    assert set(toxicity.ngram_buckets(text).tolist()) == whole
    assert len(toxicity.ngram_buckets(None)) == len(toxicity.ngram_buckets("")) <= 1


def test_a_cell_returns_no_more_than_the_best_of_equal_vectors():
    ids = np.arange(1000)[::-1].copy()
    query, found, scores = exact_topk.best_in_cell(np.ones((2, 16)), np.array([0, 2000]), np.ones((1000, 16)), ids, 5)
    assert query.tolist() == [0] * 5 + [2000] * 5 and found.tolist() == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4] and set(scores) == {16}

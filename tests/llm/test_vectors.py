"""Vector searches against brute force, with vectors that take no part."""

import numpy as np

from vellum.llm.neighbours import nearest_neighbours
from vellum.llm.top_products import top_products

ODD = [(9_000, None), (9_001, []), (9_020, [None] * 16), (9_100, [float("nan")] * 16), (9_120, [float("inf")] * 16), (9_200, [1.0, 2.0])]


def vectors(spark):
    dice = np.random.default_rng(2)
    own = dice.normal(size=(1_500, 16)).astype(np.float32)
    own[700:760] = own[0]  # ties
    rows = [(k, x.tolist(), "r") for k, x in enumerate(own)] + [(k, x, "r") for k, x in ODD]
    return own.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string").select("vec_id", "embedding")


def test_top_products_are_exact(spark):
    own, frame = vectors(spark)
    whole = np.floor(own * 64).astype(int)
    got: dict[int, list] = {}
    for r in top_products(frame).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1_500, 20))
    for query, found in got.items():
        scores = whole @ whole[query]
        best = sorted((k for k in range(1_500) if k != query), key=lambda k: (-scores[k], k))[:20]
        assert found == [(k, scores[k]) for k in best]


def test_neighbours_find_nine_in_ten(spark):
    own, frame = vectors(spark)
    rows = nearest_neighbours(frame).collect()
    hits = 0
    for query in range(0, 1_500, 100):
        away = np.sqrt(((own - own[query]) ** 2).sum(1))
        best = sorted((k for k in range(1_500) if k != query), key=lambda k: (away[k], k))[:10]
        found = {r["vec_id"]: r["score"] for r in rows if r["query_id"] == query}
        assert len(found) == 10 and all(abs(away[k] - score) < 1e-12 for k, score in found.items())
        hits += len(set(best) & set(found))
    assert hits >= 0.9 * 150


def test_empty_and_tiny_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty).count() == top_products(empty).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert [r["vec_id"] for r in nearest_neighbours(few).collect()] == [1]
    assert [r["vec_id"] for r in top_products(few).orderBy("rank").collect()] == [1, 2]

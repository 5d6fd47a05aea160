import math

import numpy as np

from roadledger.llm import embeddings
from roadledger.llm.top_products import top_products
from tests.llm.test_simhash import smallest_reachable

ODD = [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 8, 1), (9004, [1.0, None] * 4, 1), (9005, [math.nan] * 8, 1),
       (9006, [math.inf] * 8, 1), (None, [1.0] * 8, 1), (9007, [1.0] * 8, None)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 50)  # several blocks per list
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 8))
    points = np.vstack([base, np.repeat(base[:6], 60, axis=0) + rng.normal(scale=0.08, size=(360, 8)),
                        np.repeat(base[:1], 30, axis=0), base[:5] * 3])
    labels = rng.integers(0, 2, len(points))
    table = [(i, p.tolist(), int(c)) for i, (p, c) in enumerate(zip(points, labels, strict=True))]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(table + ODD, SCHEMA)).collect()}
    assert len(got) == len(table) + len(ODD)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    want = smallest_reachable(range(len(points)), lambda a, b: linked[a, b])
    true = linked.sum() - len(points)
    assert 0.9 * true <= sum(got[i].n_links for i in want) <= true
    assert np.mean([got[i].component_id == c for i, c in want.items()]) >= 0.9
    assert all(got[i].n_links <= linked[i].sum() - 1 for i in want)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, *_ in ODD)
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exact_links_of_vectors_that_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 200)
    rng = np.random.default_rng(12)
    flat = rng.normal(size=(1500, 4)) @ rng.normal(size=(4, 48)) + rng.normal(scale=0.01, size=(1500, 48))
    table = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(flat)], SCHEMA)
    unit = flat / np.linalg.norm(flat, axis=1)[:, None]
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    for exact, least in ((True, 1.0), (False, 0.99)):
        got = {r.vec_id: r.n_links for r in embeddings.near_duplicates(table, exact=exact).collect()}
        assert all(got[i] <= n for i, n in enumerate(want)) and sum(got.values()) >= least * want.sum() > 1500


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr("roadledger.llm.top_products.BUCKET", 100)
    monkeypatch.setattr("roadledger.llm.top_products.SEED", 20)
    monkeypatch.setattr("roadledger.llm.top_products.CHUNK", 10)
    rng = np.random.default_rng(9)
    points = np.floor(rng.normal(size=(600, 6)) * rng.pareto(2, size=(600, 1)) * 40)
    points[100:160] = points[50]  # ties
    points[200:203] = 0
    points[300:350] = points[10] + rng.integers(-2, 3, (50, 6))  # nearly the same direction
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)] + ODD[:6], SCHEMA)
    got = {}
    for r in top_products(table, table["vec_id"] % 10 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    # The zero vector among the odd rows is a usable candidate.
    every = [(i, p) for i, p in enumerate(points)] + [(9003, np.zeros(6))]
    for query in range(0, 600, 10):
        scores = sorted((-int(p @ points[query]), i) for i, p in every if i != query)
        assert got[query] == [(i, -s) for s, i in scores[:5]]
    few = spark.createDataFrame([(0, [1.0], 0), (1, [2.0, 5.0], 0)], SCHEMA)
    assert [tuple(r) for r in top_products(few, few["vec_id"] == 0).collect()] == [(0, 1, 1, 2)]
    assert top_products(few.limit(0), few["vec_id"] == 0).count() == 0

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadledger.llm.mixing import mix_sources, poisson_steps
from tests.llm.helpers import empty, odd, rows


def test_steps_are_the_distribution(spark):
    mean = 2.5
    got = spark.range(1).select(poisson_steps(F.lit(mean))).first()[0]
    total, want = 0.0, []
    for k in range(len(got)):
        total += math.exp(-mean) * mean ** k / math.factorial(k)
        want.append(total)
    assert got == pytest.approx(want) and got[-1] == pytest.approx(1)


def test_sources_reach_their_weights(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.lit("ten bytes!").alias("text"),
        F.when(F.col("id") < 10_000, "big").when(F.col("id") < 11_000, "small").otherwise("unused").alias("source"))
    counts = Counter(r.source for r in mix_sources(docs, {"big": 1, "small": 1}).collect())
    assert set(counts) == {"big", "small"}
    assert counts["big"] == pytest.approx(5500, rel=0.06) and counts["small"] == pytest.approx(5500, rel=0.06)


def test_the_same_seed_draws_the_same_and_order_is_shuffled(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "'t' AS text", "'s' AS source")
    once, again = rows(mix_sources(docs)), rows(mix_sources(docs.repartition(7)))
    assert sorted(once) == sorted(again) and once != sorted(once)
    assert sorted(once) != sorted(rows(mix_sources(docs, seed=3)))


def test_odd_tables_and_wrong_weights(spark):
    assert mix_sources(odd(spark)).columns == odd(spark).columns
    assert {r[0] for r in rows(mix_sources(odd(spark)))} <= {r[0] for r in rows(odd(spark))}
    assert rows(mix_sources(empty(spark))) == []
    with pytest.raises(ValueError):
        mix_sources(odd(spark), {"a": -1.0})


def test_a_tiny_source_reaches_its_weight(spark):
    docs = spark.createDataFrame([(i, "x" * 999, "big") for i in range(100)] + [(i, "", "tiny") for i in range(100, 110)],
                                 "doc_id long, text string, source string")
    counts = Counter(r.doc_id for r in mix_sources(docs, {"big": 1, "tiny": 9}).collect())
    mean = 0.9 * 100_010 / 10  # copies of each tiny document
    tiny = [counts[i] for i in range(100, 110)]
    assert all(abs(n - mean) < 5 * math.sqrt(mean) for n in tiny) and len(set(tiny)) > 5


def test_one_empty_text_without_source_does_not_stop_the_mixture(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('x', 100000) AS text", "'big' AS source").union(
        spark.createDataFrame([(300, "", None)], "doc_id long, text string, source string"))
    counts = Counter(r.source for r in mix_sources(docs).select("source").collect())
    assert counts["big"] > 200 and counts[None] > 100

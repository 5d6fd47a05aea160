import random

import numpy as np
from pyspark.sql import functions as F

from roadledger.llm import language, toxicity
from tests.llm.helpers import empty, odd, rows

SYLLABLES = {"xa": ["ka", "ro", "min", "tu"], "xb": ["schl", "ürg", "ent", "och"]}  # two made-up languages


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, text(rng, lang, rng.randint(5, 200)), lang)
                                  for i in range(300) for lang in SYLLABLES], "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id < 200"))
    found = docs.filter("doc_id >= 200").select("lang", language.identify(F.col("text"), model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.98 * len(found)
    got = odd(spark).select("doc_id", language.identify(F.col("text"), model).alias("found")).collect()
    assert {r.doc_id for r in got if r.found.lang == "und" and r.found.score == 0} == {2, 3, 4}
    assert all(0 <= r.found.score <= 1 for r in got)
    assert language.keep_identified(odd(spark), model).columns == odd(spark).columns
    assert rows(language.keep_identified(empty(spark), model)) == []


def test_without_labelled_texts_no_language_is_known(spark):
    for docs in (empty(spark), odd(spark).withColumn("lang", F.lit(None).cast("string"))):
        model = language.fit(docs)
        found = docs.select(language.identify(F.col("text"), model).alias("found")).select("found.*")
        assert rows(found) == [("und", 0.0)] * docs.count()
        assert rows(language.keep_identified(docs, model)) == []


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(600):
        words = text(rng, "xa", rng.randint(5, 80)).split()
        if i % 5 == 0:  # a made-up insult
            words[rng.randrange(len(words))] = "Grumblefoot!"
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1), (9999, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.filter("doc_id IS NULL OR doc_id < 400 OR doc_id > 9000"))
    scores = dict(rows(docs.filter("doc_id >= 400").select("doc_id", toxicity.toxicity(F.col("text"), model))))
    assert all((score >= 0.3) == (i % 5 == 0) for i, score in scores.items())
    assert len(model.cells) < 100
    assert all(0 <= r[0] <= 0.3 for r in rows(odd(spark).select(toxicity.toxicity(F.col("text"), model))))
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert {r[0] for r in rows(odd(spark).select(toxicity.toxicity(F.col("text"), unlabelled)))} == {0.5}


def test_rare_features_count_only_if_asked_for():
    cells = [np.array([5, 9]), np.array([9]), np.array([7, 9]), np.array([7]), np.array([7])]
    labels = np.array([1.0, 0, 0, 1, 1])
    assert set(toxicity.train(cells, labels, l1=0).cells) == {7, 9}
    assert set(toxicity.train(cells, labels, min_texts=1, l1=0).cells) == {5, 7, 9}

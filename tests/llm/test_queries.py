"""The ready jobs over a small folder of tables, against plain versions.  All texts and credentials are made up."""

import hashlib
import math
import random
import re
import zlib

import pytest

import corpus_pipeline
from roadledger.llm import queries
from tests.llm.helpers import rows

RNG = random.Random(12)
WORDS = {"en": "the and of to that with bridge river stone old".split(), "de": "der und die von mit nicht Brücke Fluss alt über".split()}
SECRETS = ["password=hunter22", "token: abc", "AKIA" + "B7" * 8, "0f" * 12, "secret = " + "0f" * 13]


def _text(lang):
    words = RNG.choices(WORDS[lang], k=RNG.randint(5, 60))
    return " ".join([*words, RNG.choice(SECRETS)] if RNG.random() < 0.3 else words)


DOCS = [(i, _text(lang := RNG.choice(["en", "de"])), lang, RNG.choice("aab")) for i in range(240)]
DOCS += [(i + 240, *DOCS[i * 7][1:]) for i in range(30)] + [(270, None, "en", "a"), (271, "", None, None), (272, "12 34 !", "en", "a")]
TOXIC = "you stupid idiot"
VECTORS = [(i, [RNG.gauss(0, 1) for _ in range(8)], RNG.choice([0, 1])) for i in range(150)]
VECTORS += [(i + 150, [x + RNG.gauss(0, 0.02) for x in VECTORS[i][1]], VECTORS[i][2]) for i in range(40)]
VECTORS += [(190, None, 0), (191, [0.0] * 8, 0), (192, [math.nan] * 8, 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, f"{t} {TOXIC}" if t and i % 5 == 0 else t, lang, source) for i, t, lang, source in DOCS]
    labels = [(i, int(bool(t) and i % 5 == 0)) for i, t, _, _ in DOCS]
    for name, data, schema in (("documents", docs, "doc_id long, text string, lang string, source string"),
                               ("labels", labels, "doc_id long, toxic int"),
                               ("embeddings", VECTORS, "vec_id long, embedding array<float>, label int")):
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_shards_are_even_and_keep_equal_texts_together(spark, folder, texts):
    got = {r.doc_id: r for r in queries.size_balanced_shards(spark, folder).collect()}
    assert set(got) == set(texts)
    sizes, slots, shard_of = [0] * 16, [[] for _ in range(16)], {}
    for i, r in got.items():
        data = (texts[i] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(texts[i] or "", r.shard) == r.shard
    assert max(sizes) - min(sizes) <= 2 * max(len(t or "") for t in texts.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_mixture_repeats_whole_documents(spark, folder, texts):
    got = queries.source_mixture(spark, folder).collect()
    assert all(texts[r.doc_id] == r.text for r in got) and 0.5 * len(texts) < len(got) < 2 * len(texts)


def test_secret_digests(spark, folder, texts):
    patterns = {"assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for r in queries.document_secrets(spark, folder).collect():
        found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, texts[r.doc_id] or "") if len(m[2 if kind == "assign" else 0]) >= least[kind]]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(f[3] == kind for f in found) for kind in patterns]
        assert set(listed.split(",")) - {""} <= set(r.spans.split(","))


def test_repeats_go_but_the_first_stays(spark, folder, texts):
    got = {r.doc_id: r.text for r in queries.documents_without_repeats(spark, folder).collect()}
    assert set(got) == set(texts)
    first = {}
    for i in sorted(texts):
        if texts[i] and len(texts[i].split()) >= 20:
            assert (got[i] == texts[i]) if first.setdefault(texts[i], i) == i else len(got[i]) < len(texts[i])


def test_folds_of_classifiers(spark, folder, texts):
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    toxicity = {r.doc_id: r for r in queries.document_toxicity(spark, folder).collect()}
    assert set(languages) == set(toxicity) == set(texts)
    lang = {i: own for i, _, own, _ in DOCS}
    right = []
    for i in texts:
        check = zlib.crc32(str(i).encode())
        assert (languages[i].held_out, toxicity[i].held_out) == (check % 3 == 1, check % 4 == 2)
        assert 0 <= languages[i].score <= 1 and 0 <= toxicity[i].score <= 1
        assert toxicity[i].predicted == int(toxicity[i].score >= 0.3)
        if not re.search(r"[^\W\d_]", texts[i] or ""):
            assert languages[i].lang_pred == "und"
        elif languages[i].held_out:
            right.append(languages[i].lang_pred == lang[i])
    assert sum(right) >= 0.9 * len(right)


def test_products_and_links_of_vectors(spark, folder):
    vectors = {i: [math.floor(256 * float(x)) for x in row] for i, row, _ in (
        (r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect())
        if row and all(map(math.isfinite, row))}
    want = []
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(rows(queries.highest_products(spark, folder))) == sorted(want)
    links = {r.vec_id: r for r in queries.linked_embeddings(spark, folder).collect()}
    assert len(links) == len(VECTORS) and all(links[i].n_links == 0 for i in (190, 191, 192))
    assert sum(links[i + 150].component_id == i for i in range(40)) >= 36


def test_the_whole_pipeline(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns[:3] == ["doc_id", "lang", "source"] and got.count() > 50

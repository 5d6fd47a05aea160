from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadledger.llm import spelling
from tests.llm.helpers import empty, odd, rows
from tests.test_plans import plan


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, least_length, least_count, ratio):
    """Every word compared with every other."""
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least_length and n >= least_count}
    around = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= ratio * counts[w] else None for w, vs in around.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text("abé", min_size=1, max_size=5), st.sampled_from([1, 2, 4, 9, 40])), min_size=30, max_size=60))
def test_equals_comparing_all_words(spark, parts):
    words = [w for w, n in parts for _ in range(n)]
    table = spark.createDataFrame([(w,) for w in [*words, None]], "word string")
    got = spelling.spelling_variants(table, least_length=2, least_count=2, ratio=2)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(rows(got)) == expected(words, 2, 2, 2)


def test_chains_lead_to_one_root(spark):
    words = ["bridges"] * 125 + ["bridge"] * 25 + ["bridg"] * 5 + ["brxdg"]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(table, 5, 1).collect()}
    assert got == {"bridges": (None, "bridges"), "bridge": ("bridges", "bridges"), "bridg": ("bridge", "bridges"),
                   "brxdg": ("bridg", "bridges")}


def test_parts_of_words_are_not_broadcast(spark):
    words = spark.createDataFrame([("bridge", 5, 0), ("bridges", 9, 1)], "word string, n long, id long")
    assert "BroadcastHashJoin" not in plan(spelling._places(words))


def test_words_of_odd_texts(spark):
    found = Counter(r.word for r in spelling.word_occurrences(odd(spark), least_length=5).collect())
    assert found == {"stone": 2, "bridge": 2}
    kept = spark.createDataFrame([(1, "ÉCOLE-Straße x’Überall"), (None, "ABCDEFG")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.word_occurrences(kept, 5).collect()) == ["abcdefg", "straße", "École", "Überall"]


def test_empty_table(spark):
    assert rows(spelling.spelling_variants(spelling.word_occurrences(empty(spark)))) == []

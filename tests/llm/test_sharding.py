import random

import numpy as np

from roadledger.llm.sharding import combine, shard_by_size
from tests.llm.helpers import empty, odd, rows


def test_differencing_beats_dealing_in_turn():
    sizes = np.random.default_rng(1).exponential(1000, 400)
    parts = np.zeros((400, 8), np.int64)
    parts[:, 0] = sizes
    shards = combine(parts)[:, 0]
    loads = np.bincount(shards, parts[:, 0], minlength=8)
    assert loads.max() - loads.min() <= 0.001 * loads.mean()


def test_shards_are_even_and_slots_gapless_beside_a_hot_text(spark):
    rng = random.Random(2)
    docs = [(i, "hot text" * 5) for i in range(900)] + [
        (i, "x" * rng.randint(1, 300) + str(i)) for i in range(900, 3000)]
    found = rows(shard_by_size(spark.createDataFrame(docs, "doc_id long, text string"), shards=4))
    loads, slots, where = {}, {}, {}
    text = dict(docs)
    for doc, size, _, shard, slot in found:
        loads[shard] = loads.get(shard, 0) + size
        slots.setdefault(shard, []).append(slot)
        where.setdefault(text[doc], set()).add(shard)
    assert len(found) == 3000 and all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) <= 0.01 * sum(loads.values())


def test_a_text_larger_than_a_fair_share_gets_a_shard_of_its_own(spark):
    docs = [(i, "hot text" * 50) for i in range(500)] + [(i, f"other {i}") for i in range(500, 1000)]
    found = rows(shard_by_size(spark.createDataFrame(docs, "doc_id long, text string"), shards=4))
    hot = {r[3] for r in found if r[0] < 500}
    assert len(hot) == 1 and not hot & {r[3] for r in found if r[0] >= 500}


def test_odd_and_empty_tables(spark):
    found = rows(shard_by_size(odd(spark), shards=3))
    assert sorted((str(r[0]), r[1]) for r in found) == sorted(
        (str(d[0]), len((d[1] or "").encode()) + 1) for d in rows(odd(spark)))
    assert rows(shard_by_size(empty(spark))) == []

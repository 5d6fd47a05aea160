import random
import re

import xxhash

from roadledger.llm.simhash import _links, keep_one_per_group, near_duplicates, text_fingerprint
from roadledger.operators.components import connected_components
from tests.llm.helpers import ODD_DOCS, empty, odd, rows


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if found[b] < found[a] and linked(a, b):
                    found[a] = found[b]
                    changed = True
    return found


def test_fingerprint_equals_the_definition():
    for text in ["", "One", "one two", "A b\x0bc d É e  f g a b c d", *(d[1] for d in ODD_DOCS if d[0] != 5)]:
        assert text_fingerprint(text.encode() if text else None) == plain_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64)))
    prints = sorted(set(prints))
    nodes = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)],
                                  "node long, fingerprint long")
    got = dict(rows(connected_components(_links(nodes, segments=4))))
    want = smallest_reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {n: got.get(n, n) for n in want} == want


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id * 7 % 301 AS a", "(id + 1) * 7 % 301 AS b")
    assert {c for _, c in rows(connected_components(chain))} == {0}


def test_odd_and_empty_tables(spark):
    got = {(r[0], r[2]) for r in rows(near_duplicates(odd(spark)))}
    # NULL, empty and blank texts all have fingerprint 0.
    assert got == {(1, 1), (2, 2), (3, 2), (4, 2), (None, None), (5, 5), (6, 6)}
    kept = keep_one_per_group(odd(spark))
    assert kept.columns == odd(spark).columns
    assert sorted(str(r[0]) for r in rows(kept)) == ["1", "2", "5", "6", "None"]
    assert rows(near_duplicates(empty(spark))) == [] and rows(keep_one_per_group(empty(spark))) == []


def test_repeated_ids_keep_a_text_of_their_own_group(spark):
    text, other = "one two three four five six seven eight", "a quite different text about old stone bridges"
    docs = spark.createDataFrame([(1, text), (2, text), (2, other), (2, other), (3, None)], "doc_id long, text string")
    for parts in (1, 3):
        assert sorted(map(tuple, keep_one_per_group(docs.repartition(parts)).collect())) == [(1, text), (2, other), (3, None)]


def test_links_need_no_more_than_the_looked_up_segments(spark):
    near = [(0, 0), (1, 3), (2, 1 | 1 << 40), (3, -1 << 62), (4, 7 << 30), (5, (7 << 30) - (1 << 63))]
    nodes = spark.createDataFrame(near, "node long, fingerprint long")
    want = {(a, b) for a, x in near for b, y in near if a > b and ((x ^ y) & (1 << 64) - 1).bit_count() <= 2}
    for segments in (1, 2, 3, 4):
        assert {tuple(r) for r in _links(nodes, segments).collect()} == want

import base64
import hashlib
import os
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadledger.llm import alignment
from tests.llm.helpers import ODD_DOCS, SCHEMA, empty, odd
from tests.test_plans import plan

TEXTS = ["  two  blanks ", "a\n\n b \n  c\t d", "<|endoftext|> <s> </s> <0x41>", "\0 tab\there", "▁▁ x▁y", " ",
         "It's 12,345.67 naïve — 'll", "foo　 bar  baz\x1c qux", "the the the theatre thereof"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return ranks, model.read(), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


@given(st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), min_size=1))
def test_shared_ends(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    both = sorted(set(a) & set(b))
    assert alignment.shared_ends(a, b) == ([a.index(e) for e in both], [b.index(e) for e in both])


def expected(docs, files):
    """The same by encoding whole texts with both libraries and comparing all ends."""
    ranks, model, library_a = files
    library_a.encode_special_tokens = True
    library_b = sentencepiece.SentencePieceProcessor(model_proto=model)
    token_a = {i: t for t, i in ranks.items()}
    token_b = alignment.piece_vocabulary(model).tokens
    found, counts = [], Counter()
    for doc_id, text in docs:
        a = library_a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = library_b.encode(text) if text else []
        spelled = [b"".join(map(t.__getitem__, ids)) for t, ids in ((token_a, a), (token_b, b))]
        if not text or any(s != (" " + text).encode() for s in spelled):
            found.append((doc_id, [], [], [], ""))
            continue
        ends = []
        for tokens, ids in ((token_a, a), (token_b, b)):
            sizes = [len(tokens[i]) for i in ids]
            ends.append(list(accumulate(sizes)))
        links = [(a[bisect_left(ends[0], p)], b[bisect_left(ends[1], p)]) for p in sorted({*ends[0], *ends[1]})]
        groups, i, j = [], 0, 0
        for p in sorted({*ends[0]} & {*ends[1]}):
            k, m = bisect_left(ends[0], p) + 1, bisect_left(ends[1], p) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        counts.update(links)
        found.append((doc_id, a, b, links, ";".join(groups)))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted(((doc_id, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links),
                    sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                   for doc_id, a, b, links, groups in found), key=str)


def test_equals_whole_texts(spark, files):
    docs = [(d[0], d[1]) for d in ODD_DOCS] + list(enumerate(TEXTS, 10))
    table = spark.createDataFrame([(i, t, None, None, 0.0) for i, t in docs], SCHEMA).repartition(3)
    got = alignment.align_tokenizers(table, *files[:2])
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, files)


def test_blocks_meet_their_totals_one_at_a_time(spark, files):
    text = plan(alignment.align_tokenizers(odd(spark), *files[:2]))
    assert "FlatMapCoGroupsInArrow" in text and "MapInArrow (" not in text


def test_empty_table(spark, files):
    assert alignment.align_tokenizers(empty(spark), *files[:2]).collect() == []

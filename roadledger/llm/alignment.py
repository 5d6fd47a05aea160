"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both token sequences of a text are arrays of byte ends.  Where an end occurs in
both, a group of tokens closes.  The arrays are compared at a shift between
their indexes: as long as tokens match one to one the shift stays, and probes of
1, 2, 4, ... tokens jump over the whole stretch.  Only where a group is
irregular are its ends walked one by one; what it has more on one side becomes
the new shift.

Neither tokenizer lets a token reach over a single blank between two other
characters, so texts are cut there and each task tokenizes and aligns every
different word once.  Which pairs of tokens overlap is counted over the whole
corpus: a task writes the pairs of a block of texts once, not once per text, and
gets their totals back the same way.  Texts stay rows of their own, and blocks meet
their totals one at a time, so a task needs no more memory for more of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from roadledger.llm.common import column, staged

BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARK = "▁"  # stands for a blank inside pieces
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_UNEVEN = re.compile(r"\s\s|^\s|\s\Z")
_SLICE_CHARS = 1 << 20  # text tokenized at once
_BLOCK_CHARS = 1 << 23  # text whose pairs are counted together
_KNOWN_WORDS = 1 << 18  # remembered words before a task starts afresh

_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
_LONGS, _INTS = T.ArrayType(T.LongType(), False), T.ArrayType(T.IntegerType(), False)


def shared_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Indexes in both arrays of the ends that both have, in order.

    The arrays rise strictly and their last ends are equal.
    """
    in_a, in_b = [], []
    i = j = 0
    while i < len(ends_a):
        start, step = i, 1
        while i + step <= len(ends_a) and ends_a[i:i + step] == ends_b[j:j + step]:
            i, j, step = i + step, j + step, step * 2
        while step := step >> 1:  # the stretch ends within the last probe
            if i + step <= len(ends_a) and ends_a[i:i + step] == ends_b[j:j + step]:
                i, j = i + step, j + step
        in_a.extend(range(start, i))
        in_b.extend(range(start + j - i, j))
        if i < len(ends_a):
            while (a := ends_a[i]) != (b := ends_b[j]):
                if a < b:
                    i += 1
                else:
                    j += 1
            in_a.append(i)
            in_b.append(j)
            i, j = i + 1, j + 1
    return in_a, in_b


@dataclass
class Vocabulary:
    """A tokenizer: encodes words that follow a blank, and has the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]
    names: list[str] = field(init=False)
    sizes: np.ndarray = field(init=False)

    def __post_init__(self):
        self.names = [str(i) for i in range(len(self.tokens))]
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)


def byte_vocabulary(ranks: dict[bytes, int], pattern: str = BYTE_PATTERN) -> Vocabulary:
    """A byte-level BPE vocabulary given as tokens with their merge ranks; no special tokens."""
    encoding = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary(lambda words: [encoding.encode_ordinary(" " + w) for w in words], tokens)


def piece_vocabulary(model: bytes) -> Vocabulary:
    """A SentencePiece vocabulary whose words begin with a mark that the model itself adds."""
    proto = model_pb2.ModelProto.FromString(model)
    spec, inner = proto.normalizer_spec, re.compile(f"[^{MARK}]{MARK}")
    if (spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
            or proto.trainer_spec.treat_whitespace_as_suffix or any(inner.search(p.piece) for p in proto.pieces)):
        raise ValueError("the piece model must keep texts as they are and its pieces must not reach over blanks")
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    byte = model_pb2.ModelProto.SentencePiece.BYTE
    tokens = [bytes([int(p.piece[3:5], 16)]) if p.type == byte else p.piece.replace(MARK, " ").encode()
              for p in proto.pieces]
    return Vocabulary(lambda words: processor.encode(words, num_threads=1), tokens)


class WordAligner:
    """Tokenizes and aligns words with both vocabularies, each different word once.

    ``exact`` tells whether the tokens of both spell the word out.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, len(_NUMBERS)), np.int64)
        self.exact = np.zeros(0, bool)
        self.links, self.first_link = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.number)

    def __call__(self, words: list[str]) -> np.ndarray:
        """The numbers of the words, after learning the new ones."""
        if new := list(dict.fromkeys(w for w in words if w not in self.number)):
            self._learn(new)
        return np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))

    def _learn(self, new: list[str]) -> None:
        self.number.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
        spelt = [(" " + w).encode() for w in new]
        found = [vocabulary.encode(new) for vocabulary in (self.a, self.b)]
        exact = np.ones(len(new), bool)
        for vocabulary, ids in zip((self.a, self.b), found, strict=True):
            exact &= [b"".join(map(vocabulary.tokens.__getitem__, own)) == word
                      for own, word in zip(ids, spelt, strict=True)]
        # Words that are not spelt out have no tokens and so no groups or links.
        ids = [[own if ok else [] for own, ok in zip(side, exact, strict=True)] for side in found]
        until = [np.cumsum([len(own) for own in side]) for side in ids]
        flat = [np.fromiter(chain.from_iterable(side), np.int64, int(last[-1])) for side, last in
                zip(ids, until, strict=True)]
        ends = [np.cumsum(v.sizes[own]) for v, own in zip((self.a, self.b), flat, strict=True)]
        last_a, last_b = shared_ends(ends[0].tolist(), ends[1].tolist())
        groups = self._spelled_groups(flat, last_a, last_b)
        until_group = np.searchsorted(last_a, until[0]).tolist()
        self.groups += [";".join(groups[i:j]) for i, j in zip([0, *until_group], until_group, strict=False)]

        # Between two neighbouring ends of either side exactly one token of each side lies: a link.
        points = np.union1d(*ends)
        links = flat[0][np.searchsorted(ends[0], points)] << 32 | flat[1][np.searchsorted(ends[1], points)]
        bytes_until = np.cumsum([len(w) if ok else 0 for w, ok in zip(spelt, exact, strict=True)])
        until_link = np.searchsorted(points, bytes_until, side="right")
        counts = np.stack([*until, until_group, until_link], axis=1)
        self.counts = np.concatenate([self.counts, np.diff(counts, axis=0, prepend=0)])
        self.first_link = np.concatenate([self.first_link, self.first_link[-1] + until_link])
        self.links, self.exact = np.concatenate([self.links, links]), np.concatenate([self.exact, exact])

    def _spelled_groups(self, flat: list[np.ndarray], last_a: list[int], last_b: list[int]) -> list[str]:
        names_a, names_b = (list(map(v.names.__getitem__, ids)) for v, ids in zip((self.a, self.b), flat, strict=True))
        groups, i, j = [], 0, 0
        for a, b in zip(last_a, last_b, strict=True):
            groups.append(f"{','.join(names_a[i:a + 1])}|{','.join(names_b[j:b + 1])}")
            i, j = a + 1, b + 1
        return groups


def words_of(text: str) -> list[str]:
    """The parts of a text between single blanks; other white space stays inside them."""
    return _BETWEEN.split(text) if _UNEVEN.search(text) else text.split(" ")


class Block:
    """Aligned texts of a task whose pairs of tokens are counted together."""

    def __init__(self, aligner: WordAligner):
        self.aligner, self.chars = aligner, 0
        self.ids: list[pa.Array] = []
        self.words, self.lengths, self.counts, self.digests = [], [], [], []

    def add(self, ids: pa.Array, texts: list[str | None]) -> None:
        units = [words_of(t) if t else [] for t in texts]
        numbers = self.aligner(list(chain.from_iterable(units)))
        until = np.fromiter(accumulate(map(len, units)), np.int64, len(units))
        wrong = np.concatenate([[0], np.cumsum(~self.aligner.exact[numbers])])
        spelled = [(b > a) and wrong[b] == wrong[a] for a, b in zip([0, *until], until, strict=False)]
        kept = [numbers[a:b] if ok else numbers[:0] for a, b, ok in zip([0, *until], until, spelled, strict=False)]
        self.ids.append(ids)
        self.words += kept
        self.lengths += [len(k) for k in kept]
        self.counts += [self.aligner.counts[k].sum(axis=0) for k in kept]
        texts_of = self.aligner.groups.__getitem__
        self.digests += [sha256(";".join(map(texts_of, k.tolist())).encode()).hexdigest() if len(k) else "" for k in kept]
        self.chars += sum(len(t) for t in texts if t)

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        """One row per text with its words, then one with the links of each different word and all pairs with counts."""
        flat = np.concatenate([np.zeros(0, np.int32), *self.words])
        used, words, times = np.unique(flat, return_inverse=True, return_counts=True)
        first, last = self.aligner.first_link[used], self.aligner.first_link[used + 1]
        sizes = last - first
        pick = np.arange(sizes.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]])[:len(sizes)], sizes)
        pairs, links = np.unique(self.aligner.links[pick], return_inverse=True)
        totals = np.bincount(links, np.repeat(times, sizes), len(pairs)).astype(np.int64)
        counts = np.array(self.counts, np.int64).reshape(-1, len(_NUMBERS))
        until, ids = pa.array(np.cumsum([0, *self.lengths]).astype(np.int32)), pa.concat_arrays(self.ids)
        yield _batch(ids.type, len(self.lengths), {
            "block": pa.array(np.full(len(self.lengths), number)), "doc_id": ids,
            **{n: pa.array(c) for n, c in zip(_NUMBERS, counts.T, strict=True)}, "digest": pa.array(self.digests, pa.string()),
            "word": pa.ListArray.from_arrays(until, pa.array(words.astype(np.int32)))})
        shared = {"size": sizes.astype(np.int32), "link": links.astype(np.int32), "a": (pairs >> 32).astype(np.int32),
                  "b": (pairs & 0xFFFFFFFF).astype(np.int32), "times": totals}
        yield _batch(ids.type, 1, {"block": pa.array([number]), **{
            n: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for n, v in shared.items()}})


def _batch(id_type: pa.DataType, rows: int, values: dict[str, pa.Array]) -> pa.RecordBatch:
    """Rows of a block, with NULL in the columns that have no values."""
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    types = {"block": pa.int64(), "doc_id": id_type, **dict.fromkeys(_NUMBERS, pa.int64()), "digest": pa.string(),
             **dict.fromkeys(("word", "size", "link", "a", "b"), ints), "times": longs}
    return pa.RecordBatch.from_pydict({n: values[n] if n in values else pa.nulls(rows, t) for n, t in types.items()})


def align_tokenizers(docs: DataFrame, ranks: dict[bytes, int], model: bytes, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a piece model (B) lie over each text.

    Both encode a blank followed by the text, without special tokens.  Per row
    of ``docs``: doc_id; n_a and n_b tokens; n_groups between common ends;
    n_links, the pairs of tokens that overlap; n_best, the links whose pair is the
    most frequent one of its B token in the corpus (ties included); count_sum,
    the corpus-wide counts of all links added up; and a digest of the groups.

    Texts that are NULL or empty, or that either vocabulary cannot spell out,
    have zeros and an empty digest.  Repeated rows each count.  An empty table
    gives an empty result.
    """
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("block", T.LongType()), ("doc_id", id_type), *((n, T.LongType()) for n in _NUMBERS), ("digest", T.StringType()),
        ("word", _INTS), ("size", _INTS), ("link", _INTS), ("a", _INTS), ("b", _INTS), ("times", _LONGS))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAligner(byte_vocabulary(ranks), piece_vocabulary(model))
        block, number = Block(aligner), TaskContext.get().partitionId() << 32
        for ids, texts in _slices(batches):
            block.add(ids, texts)
            if block.chars >= _BLOCK_CHARS or len(aligner) > _KNOWN_WORDS:
                yield from block.rows(number)
                if len(aligner) > _KNOWN_WORDS:
                    aligner.forget()
                block, number = Block(aligner), number + 1
        if block.ids:
            yield from block.rows(number)

    blocks = staged(docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
                    .mapInArrow(run, schema))
    texts = blocks.drop("a", "b", "times").groupBy("block")
    return texts.cogroup(_pair_totals(blocks).groupBy("of_block")).applyInArrow(_scores, T.StructType([
        T.StructField("doc_id", id_type), *(T.StructField(n, T.LongType()) for n in (*_NUMBERS, "n_best", "count_sum")),
        T.StructField("groups_sha256", T.StringType())]))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Rows in runs that hold a bounded amount of text (one row at least)."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        start, chars = 0, 0
        for i, t in enumerate(texts):
            chars += len(t or "")
            if chars >= _SLICE_CHARS or i == len(texts) - 1:
                yield batch.column(0).slice(start, i + 1 - start), texts[start:i + 1]
                start, chars = i + 1, 0


def _pair_totals(blocks: DataFrame) -> DataFrame:
    """(of_block, place, total, best): each pair's place in a block, its count in the corpus and whether it is B's best."""
    pairs = blocks.filter("size IS NOT NULL").select(
        "block", F.posexplode(F.arrays_zip("a", "b", "times")).alias("place", "pair")).select("block", "place", "pair.*")
    counted = staged(pairs.groupBy("a", "b").agg(F.sum("times").alias("total")))
    highest = counted.groupBy("b").agg(F.max("total").alias("highest"))
    rated = counted.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    return pairs.select("block", "place", "a", "b").join(rated, ["a", "b"]).select(
        F.col("block").alias("of_block"), "place", "total", "best")


def _scores(block: pa.Table, totals: pa.Table) -> pa.Table:
    """The texts of one block with the totals of their links."""
    is_text = block["size"].is_null()
    texts, shared = block.filter(is_text), block.filter(pc.invert(is_text))
    size, link = (shared[n].combine_chunks().flatten().to_numpy() for n in ("size", "link"))
    words = texts["word"].combine_chunks()
    word, length = words.flatten().to_numpy(), pc.list_value_length(words).to_numpy()
    place, out = totals["place"].to_numpy(), {}
    for name, column_name in (("n_best", "best"), ("count_sum", "total")):
        values = np.zeros(len(place), np.int64)
        values[place] = totals[column_name].to_numpy()
        out[name] = pa.array(_sums(_sums(values[link], size)[word], length))
    return pa.table({"doc_id": texts["doc_id"], **{n: texts[n] for n in _NUMBERS}, **out, "groups_sha256": texts["digest"]})


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values with the given sizes."""
    until = np.concatenate([[0], np.cumsum(values)])
    last = np.cumsum(sizes)
    return until[last] - until[last - sizes]

"""SentencePiece encoding with source spans, and decoding.

A text is first normalised by longest-prefix matches in the model's compiled
character map, and every normalised byte remembers the source byte it came
from.  Pieces are then found in the normalised text, and their ends are
projected back, so each piece has a byte span of the original text.

No piece of a prefix-marked vocabulary reaches over the start of a word, so
the merges of one word never depend on its neighbours.  Each task therefore
encodes every different word once and looks repeats up.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from roadledger.llm.common import column

MARK = "▁"  # stands for a blank inside pieces
_MARK_BYTES = MARK.encode()
_SLICE_BYTES = 1 << 20  # text encoded at once
_KNOWN_WORDS = 1 << 17  # remembered words before a task starts afresh

ENCODED = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("begins", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("ends", T.ArrayType(T.IntegerType(), False), False),
])


class CharacterMap:
    """The compiled map of a model: a double-array trie of prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._trie = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size:]
        # ASCII bytes that neither start a match alone nor together with another ASCII byte
        untouched = bytes(b for b in range(128) if b != 32 and not any(
            self.longest(bytes(pair), 0) for pair in ((b,), *((b, c) for c in range(128)))))
        self.plain = re.compile(b"[" + re.escape(untouched) + b"]+(?![\x80-\xff])") if untouched else None

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest mapped prefix of ``data[at:]``."""
        if not self._trie:
            return None
        trie, found = self._trie, None
        node = self._child(trie[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = trie[node] if node < len(trie) else 0
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._child(unit)
            if unit >> 8 & 1:
                found = trie[node] & 0x7FFFFFFF, i + 1 - at
        if found is None:
            return None
        return self._texts[found[0]:self._texts.index(b"\0", found[0])], found[1]

    @staticmethod
    def _child(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class Normaliser:
    """Normalises a text as a model's normaliser settings say, keeping the alignment."""

    def __init__(self, spec: model_pb2.NormalizerSpec, mark_last: bool = False, symbols: tuple[str, ...] = ()):
        self.spec, self.mark_last = spec, mark_last
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.symbols = re.compile(b"|".join(
            re.escape(s.encode()) for s in sorted(symbols, key=len, reverse=True))) if symbols else None
        self.blank = _MARK_BYTES if spec.escape_whitespaces else b" "
        self.direct = not (spec.precompiled_charsmap or symbols or spec.remove_extra_whitespaces or mark_last)

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each of them and the end, its source offset."""
        if not text:
            return b"", np.zeros(1, np.int32)
        prefix = self.blank if self.spec.add_dummy_prefix else b""
        if self.direct:
            source = np.frombuffer(text, np.uint8)
            sizes = np.where(source == 32, len(self.blank), 1)
            offsets = np.repeat(np.arange(len(text), dtype=np.int32), sizes)
            return prefix + text.replace(b" ", self.blank), np.concatenate(
                [np.zeros(len(prefix), np.int32), offsets, np.array([len(text)], np.int32)])
        return self._mapped(text, prefix)

    def _mapped(self, text: bytes, prefix: bytes) -> tuple[bytes, np.ndarray]:
        squeeze = self.spec.remove_extra_whitespaces
        parts, offsets, after_blank = [], [], squeeze
        for new, at, kept in self._matches(text):
            if squeeze:
                new = new.lstrip(b" ") if after_blank else new
                after_blank = new.endswith(b" ") if new else after_blank
            if new:
                parts.append(new)
                offsets.append(range(at, at + len(new)) if kept else [at] * len(new))
        joined, where, end = b"".join(parts), np.fromiter(chain(*offsets), np.int32), len(text)
        if squeeze and len(short := joined.rstrip(b" ")) < len(joined):
            end, joined, where = int(where[len(short)]), short, where[:len(short)]
        if not joined:
            return b"", np.zeros(1, np.int32)
        blanks = np.frombuffer(joined, np.uint8) == 32
        where = np.repeat(where, np.where(blanks, len(self.blank), 1))
        before, after = (b"", prefix) if self.mark_last else (prefix, b"")
        return before + joined.replace(b" ", self.blank) + after, np.concatenate([
            np.full(len(before), where[0], np.int32), where, np.full(len(after) + 1, end, np.int32)])

    def _matches(self, text: bytes) -> Iterator[tuple[bytes, int, bool]]:
        """(new bytes, source offset, whether the bytes are unchanged), in order."""
        at = 0
        while at < len(text):
            if self.symbols and (own := self.symbols.match(text, at)):
                yield own[0], at, True
                at = own.end()
            elif not self.symbols and self.map.plain and (run := self.map.plain.match(text, at)):
                yield run[0], at, True
                at = run.end()
            elif found := self.map.longest(text, at):
                yield found[0], at, False
                at += found[1]
            else:
                lead = text[at]
                size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                yield text[at:at + size], at, True
                at += size


class PieceEncoder:
    """Encodes texts to piece ids and the source spans of the pieces."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        kinds = model_pb2.ModelProto.SentencePiece
        own = tuple(p.piece for p in proto.pieces if p.type == kinds.USER_DEFINED)
        last = proto.trainer_spec.treat_whitespace_as_suffix
        self.normalise = Normaliser(proto.normalizer_spec, last, own)
        inner = re.compile(f"[^{MARK}]{MARK}")
        by_word = not last and any(p.piece == MARK for p in proto.pieces) and not any(
            inner.search(p.piece) for p in proto.pieces)
        self._units = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+" if by_word else r"(?s:.+)")
        self._sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        self._unknown = next((i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN), -1)
        # The merges run on text that is normalised already.
        core = model_pb2.ModelProto.FromString(model)
        spec = core.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self._merges = sentencepiece.SentencePieceProcessor(model_proto=core.SerializeToString())
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids, self._bytes = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self._first = np.zeros(1, np.int64)  # first piece of each known word, and the end

    def _learn(self, words: list[str]) -> None:
        new = list(set(words).difference(self._number))
        if not new:
            return
        found = self._merges.encode(new, num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(new))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))
        sizes = self._sizes[ids]
        first = np.concatenate([[0], np.cumsum(counts)])
        for i in np.unique(np.searchsorted(first, np.flatnonzero(ids == self._unknown), side="right") - 1):
            spans = self._merges.encode(new[i], return_type="proto").pieces
            sizes[first[i]:first[i + 1]] = [len(p.surface.encode()) for p in spans]
        self._number.update(zip(new, range(len(self._number), len(self._number) + len(new)), strict=True))
        self._first = np.concatenate([self._first, self._first[-1] + first[1:]])
        self._ids, self._bytes = np.concatenate([self._ids, ids]), np.concatenate([self._bytes, sizes])

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids, begins and ends of all texts in a row, and where each text's pieces start."""
        if len(self._number) > _KNOWN_WORDS:
            self._forget()
        normal = [self.normalise(t) for t in texts]
        units = [self._units.findall(n.decode("utf-8", "replace")) for n, _ in normal]
        flat = list(chain.from_iterable(units))
        self._learn(flat)
        number = np.fromiter(map(self._number.__getitem__, flat), np.int64, len(flat))
        counts = self._first[number + 1] - self._first[number]
        before = np.concatenate([[0], np.cumsum(counts)])
        pick = np.arange(before[-1]) + np.repeat(self._first[number] - before[:-1], counts)
        ends = np.concatenate([[0], np.cumsum(self._bytes[pick], dtype=np.int64)])
        texts_at = before[np.concatenate([[0], np.cumsum([len(u) for u in units], dtype=np.int64)])]
        begin, end = np.empty(len(pick), np.int32), np.empty(len(pick), np.int32)
        for (_, source), a, b in zip(normal, texts_at[:-1], texts_at[1:], strict=True):
            if a < b:
                own = source[ends[a:b + 1] - ends[a]]
                begin[a:b], end[a:b] = own[:-1], own[1:]
        return self._ids[pick], begin, end, texts_at


def _slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold a bounded amount of text (one row at least)."""
    group = np.cumsum(sizes) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a < b:
            yield batch.slice(a, b - a)


def encode(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces",
           decoded: str | None = None) -> DataFrame:
    """``docs`` with a column ``into``: piece ids with the byte span of each in the text.

    With ``decoded``, a column of that name holds the text decoded from the ids
    again, in the same pass over the rows.

    Ids equal those of the sentencepiece library without begin or end ids.
    A NULL or empty text has no pieces.  The added names must be new.
    """
    for name in (into, decoded):
        if name and name.lower() in (c.lower() for c in docs.columns):
            raise ValueError(f"the table has a column {name} already")
    source = docs.withColumn(into, F.coalesce(column(docs, text).cast("binary"), F.lit(b"")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model) if decoded else None
        for batch in batches:
            for part in _slices(batch, pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy()):
                ids, begins, ends, at = encoder(part.column(part.num_columns - 1).to_pylist())
                starts = pa.array(at.astype(np.int32))
                lists = [pa.ListArray.from_arrays(starts, pa.array(x)) for x in (ids, begins, ends)]
                added = [pa.StructArray.from_arrays(lists, ENCODED.names)]
                if decoded:
                    added.append(pa.array([_decoded(processor, ids[a:b]) for a, b in zip(at, at[1:], strict=False)]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *added], names=schema.names)

    schema = T.StructType([*docs.schema.fields, T.StructField(into, ENCODED, False)])
    if decoded:
        schema.add(decoded, "string", False)
    return source.mapInArrow(run, schema)


def _decoded(processor: sentencepiece.SentencePieceProcessor, ids: np.ndarray | None) -> str:
    return processor.decode(ids.tolist()) if ids is not None and len(ids) else ""


def decode(ids: Column, model: bytes) -> Column:
    """Text of a column of piece ids, as the sentencepiece library decodes them (NULL: empty)."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pd.Series([_decoded(processor, ids) for ids in batch], dtype="object")

    return decoded(ids)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, from any storage that Spark can read."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])

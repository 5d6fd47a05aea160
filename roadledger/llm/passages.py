"""Removal of passages that an earlier document has already.

Texts are cut into lines, and lines into sentences, so that a passage copied
into the middle of a line is still made of whole units.  Units are normalised
(case, blanks and punctuation do not count) and grouped by digest over the
whole corpus.  The earliest occurrence stays: the one in the document with the
smallest id, and there the first.  Other occurrences are removed where they
form a run of enough words, so a stock phrase inside an original text stays.

Short units recur by chance, so they do not count by themselves.  Neighbouring
units that include short ones are also grouped together, as passages just long
enough to be removed; lists, verse and logs are found by these.  A passage can
only recur where each of its units does, so passages are formed from repeated
units alone.  Every run of whole units with enough words that an earlier text
has in the same order is covered by such passages.  Whole texts are grouped
too, however short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged, unused_name

MIN_WORDS = 20
SHORT_UNIT = 4  # units with fewer words recur by chance and do not count towards a run
# Possessive repeats keep the search linear: nothing that a unit has taken in is tried again.
_UNIT = re.compile(r"[^\n](?:[^\n.!?。！？｡]++|[.!?]++(?!\s))*+(?:[.!?]+|[。！？｡]+[」』”’）]*|(?=\n)|\Z)\s*")
_WORD = re.compile(r"\w+")
_UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # Chinese and Japanese
_COUNTED = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")  # in writing without blanks each character is a word
_COUNTED_APART = re.compile(f"[{_UNSPACED}\u0130]")  # U+0130 falls into two words in lower case
_ASCII_WORDS = bytes(ord(chr(c).lower()) if _WORD.match(chr(c)) and c < 128 else 32 for c in range(256))
_SLICE = 500  # texts whose parts are held at once

PART = "doc bigint, version bigint, place int, start int, end int, words int, joined int, digest binary"


def _digest(data: bytes) -> bytes:
    """80 bits: enough to keep 10^11 parts apart, and little to store for each."""
    return md5(data).digest()[:10]


def text_units(text: str) -> Iterator[tuple[int, int, int, bytes]]:
    """(start, end, words, normalised text) of each line or sentence with words; offsets count code points."""
    if text.isascii():
        plain = text.encode().translate(_ASCII_WORDS)
        for unit in _UNIT.finditer(text):
            start, end = unit.span()
            words = plain[start:end].split()
            if words:
                yield start, end, len(words), b" ".join(words)
        return
    apart = _COUNTED_APART.search(text)
    for unit in _UNIT.finditer(text):
        words = _WORD.findall(unit[0].lower())
        if words:
            yield *unit.span(), len(_COUNTED.findall(unit[0])) if apart else len(words), " ".join(words).encode()


def short_passages(words: list[int], min_words: int) -> set[tuple[int, int]]:
    """(first, last) places of neighbouring units with just ``min_words`` words, some of them in short units.

    One passage starts at each unit and one ends at each, where the text has enough words.
    """
    total = [0, *accumulate(words)]
    short = [0, *accumulate(w < SHORT_UNIT for w in words)]
    found, last, first = set(), 0, 0
    for place in range(len(words)):
        while last < len(words) and total[last] - total[place] < min_words:
            last += 1
        if total[last] - total[place] >= min_words:
            found.add((place, last - 1))
        while total[place + 1] - total[first + 1] >= min_words:
            first += 1
        if total[place + 1] - total[first] >= min_words:
            found.add((first, place))
    return {(a, b) for a, b in found if a <= b and short[b + 1] > short[a]}


def text_parts(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """(place, start, end, words, joined, digest) of the units, and of the whole text at place -1.

    The whole text always has enough words.  ``joined`` is a passage's number
    of units, and 0 for a unit by itself.
    """
    units = list(text_units(text))
    for place, (start, end, words, normal) in enumerate(units):
        yield place, start, end, words, 0, _digest(normal)
    if text.strip():
        whole = b" ".join(u[3] for u in units) or text.strip().encode()
        yield -1, 0, len(text), min_words, 1, _digest(b"\0" + whole)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_ARROW = pa.schema([("doc", pa.int64()), ("version", pa.int64()), ("place", pa.int32()), ("start", pa.int32()),
                    ("end", pa.int32()), ("words", pa.int32()), ("joined", pa.int32()), ("digest", pa.binary())])


def _parts(docs: DataFrame, doc: Column, version: Column, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE):
                texts = zip(*(c.to_pylist() for c in batch.slice(start, _SLICE).columns), strict=True)
                yield _table([(d, v, *part) for d, v, text in texts for part in text_parts(text, min_words)], _ARROW)

    return docs.select(doc.alias("doc"), version.alias("version"), column(docs, "text").alias("text")).filter(
        "text IS NOT NULL").mapInArrow(run, PART)


def _repeated(parts: DataFrame) -> DataFrame:
    """The parts that occur more than once, each with ``later``: whether it is outside the earliest occurrence."""
    repeated = (parts.groupBy("digest").agg(F.min(F.struct("doc", "version", "place")).alias("first"),
                                            F.count("*").alias("times"))
                .filter("times > 1").select("digest", "first"))
    # A passage that overlaps its own first occurrence is part of it.
    first = ((F.col("doc") == F.col("first.doc")) & (F.col("version") == F.col("first.version"))
             & (F.col("place") < F.col("first.place") + F.greatest("joined", F.lit(1))))
    return parts.join(repeated, "digest").select(*parts.columns, (~first).alias("later"))


def _with_passages(repeated: DataFrame, min_words: int) -> DataFrame:
    """Later occurrences of units and whole texts, without digest, and all passages of repeated units, with one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        # Neighbouring units of a text are as far apart in place as in the sorted table.
        for (doc, version, joined, _), near in groupby(enumerate(rows), lambda r: (*r[1][:2], r[1][6], r[1][2] - r[0])):
            units = [row for _, row in near]
            for _, _, place, start, end, words, _, _, later in units:
                if later:
                    found.append((doc, version, place, start, end, words if words >= SHORT_UNIT else 0, joined, None))
            if not joined:
                for a, b in short_passages([u[5] for u in units], min_words):
                    found.append((doc, version, units[a][2], units[a][3], units[b][4], min_words, b - a + 1,
                                  _digest(b"".join(u[7] for u in units[a:b + 1]))))
            if len(found) >= 1 << 14:
                yield _table(found, _ARROW)
                found = []
        yield _table(found, _ARROW)

    return (repeated.repartition("doc", "version").distinct()
            .sortWithinPartitions("doc", "version", "joined", "place").mapInArrow(run, PART))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, into: str = "removed") -> DataFrame:
    """``docs`` without repeated passages, and a column ``into`` with the spans taken out.

    ``into`` holds structs (start, end) of code point offsets in the original
    text, in order; it is empty for a document that stays whole.  Only runs of
    repeated units with at least ``min_words`` words are removed; units of one
    to three words count where the same neighbours are repeated with them.  A
    copy of a whole document becomes an empty text, however short it is; NULL,
    empty and blank texts stay.  Rows
    equal in id and text are one document and all get the same result.  Rows
    without ``doc_id`` rank after all others.  ``into`` must be a new name.
    """
    if into.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the table has a column {into} already")
    # The text's hash tells rows with the same id, or without one, apart.
    doc = F.coalesce(column(docs, "doc_id").cast("long"), F.lit((1 << 63) - 1))
    version = F.xxhash64(column(docs, "text"))
    parts = staged(_parts(docs, doc, version, min_words))
    found = staged(_with_passages(_repeated(parts), min_words))
    passages = _repeated(found.filter("digest IS NOT NULL")).filter("later")
    # Dealt by document once, which serves all steps below.
    later = found.filter("digest IS NULL").unionByName(passages.drop("later")).drop("digest").repartition("doc", "version")
    order = Window.partitionBy("doc", "version", "joined").orderBy("place")
    runs = (later.withColumn("run", F.when(F.col("joined") > 0, F.col("place")).otherwise(
                F.col("place") - F.row_number().over(order)))
            .groupBy("doc", "version", "joined", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
            .filter(F.col("words") >= min_words))
    by_start = Window.partitionBy("doc", "version").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = (runs.withColumn("apart", F.when(F.col("start") < reached, 0).otherwise(1))
            .withColumn("run", F.sum("apart").over(by_start))
            .groupBy("doc", "version", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    doc_key, version_key = unused_name(docs, "passage_doc"), unused_name(docs, "passage_version")
    spans = staged(runs.groupBy("doc", "version").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(into))
                   .withColumnsRenamed({"doc": doc_key, "version": version_key}))
    joined = docs.join(spans, (doc == F.col(doc_key)) & (version == F.col(version_key)), "left")
    text, removed = column(docs, "text"), F.col(f"`{into}`")
    ends = F.concat(F.array(F.lit(0)), F.transform(removed, lambda s: s["end"]))
    starts = F.concat(F.transform(removed, lambda s: s["start"]), F.array(F.char_length(text)))
    kept = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), "")
    return joined.select(
        *(F.when(removed.isNotNull(), kept).otherwise(text).alias(c) if c == "text" else column(docs, c)
          for c in docs.columns),
        F.coalesce(removed, F.array().cast("array<struct<start:int,end:int>>")).alias(into))

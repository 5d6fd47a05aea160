"""Secrets in texts, with weak candidates confirmed by the parts they belong to.

Three kinds of match are secrets by themselves: a value assigned to a telling
name, a cloud access id, and a long hexadecimal string.  Other strings look
like parts of a credential only in company.  They are candidates: names of
accounts, random-looking strings and endpoints.  An interval join of the parts
of a text reports a candidate only when complementary parts lie within its
scope, a number of characters around it.

Both sides of such a join lie in one text, so it runs inside the row on arrays
of positions: nothing is shuffled, and no popular text or key can fill a task.
The arrays are sorted and scanned in slices, so that a log file with a hundred
thousand tokens takes seconds.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import column, unused_name


@dataclass(frozen=True)
class Pattern:
    """A kind of match; only matches whose ``group`` has ``least`` characters count.

    ``literal`` is text that every match contains, found faster than the pattern.
    """

    kind: str
    regex: str
    group: int = 0
    least: int = 1
    literal: str = ""


SECRETS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            group=2, least=6),
    Pattern("access", r"AKIA[A-Z0-9]+", least=20, literal="AKIA"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)
IDENTIFIER = Pattern(
    "identifier", r"""(?i:(?:access_?key|client|account|user)_?(?:id|name)?)["']?\x20*[:=]\x20*["']?[\w.@+-]{4,}""")
RANDOM = Pattern("secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40,}")
ENDPOINT = Pattern("endpoint", r"(?:https?|ftp|jdbc|postgres|mysql|redis|amqp)://[^\s\"'<>]+", literal="://")
KINDS = (*SECRETS, IDENTIFIER, RANDOM)
SCOPE = 300

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and in whatever loop it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sliced(values: Column) -> Column:
    """The array cut into about as many slices as each slice has values."""
    return _bound(values, lambda v: _bound(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda width: F.when(
        F.size(v) > 0, F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / width).cast("int")),
                                   lambda k: F.slice(v, k * width + 1, width))).otherwise(F.slice(F.array(v), 1, 0))))


def _scanned(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The values combined with all values before them; ``combine`` must be associative.

    Slices are scanned by themselves and then combined with what lies before
    them, since every step of a scan copies the array that it extends.
    """
    def scan(items: Column, last: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.slice(items, 2, F.size(items)), F.array(last(items[0])),
                           lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), last(x)))))

    def joined(slices: Column) -> Column:
        before = scan(slices, lambda own: F.element_at(own, -1))
        return F.flatten(_bound(before, lambda b: F.transform(slices, lambda own, k: F.when(k == 0, own).otherwise(
            _bound(F.get(b, k - 1), lambda first: F.transform(own, lambda x: combine(first, x)))))))

    return _bound(values, lambda v: F.when(F.size(v) > 0, _bound(
        F.transform(_sliced(v), lambda own: scan(own, lambda x: x)), joined)).otherwise(v))


def matches(text: Column, pattern: Pattern, rank: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern, as structs (start, rank, end, kind) in order.

    Offsets count code points; the end is exclusive.  They are running sums
    over the lengths of the matches and of what lies between them.
    """
    regex = F.lit(pattern.regex)
    telling = F.transform(F.regexp_extract_all(text, regex, F.lit(pattern.group)), F.char_length)
    gaps = F.transform(F.split(text, pattern.regex, -1), F.char_length)

    def span(length: Column, end: Column) -> Column:
        return F.struct((end - length).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(pattern.kind).alias("kind"))

    def spans(lengths: Column) -> Column:
        steps = F.filter(F.zip_with(lengths, gaps, lambda length, gap: length + gap), lambda step: step.isNotNull())
        all_spans = F.zip_with(lengths, _scanned(steps, lambda a, b: a + b), span)
        return F.filter(F.zip_with(all_spans, telling, lambda own, size: F.when(size >= pattern.least, own)),
                        lambda own: own.isNotNull())

    found = _bound(F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.char_length), spans).cast(_SPANS)
    return F.when(text.contains(pattern.literal) & text.rlike(pattern.regex), found).otherwise(F.array().cast(_SPANS))


def _near(parts: Column, others: Column, scope: int, near: bool = True) -> Column:
    """The parts that have (or have not) any of the others within the scope; scope -1 means an overlap.

    All are sorted by where they stop mattering to a part, last first.  The
    smallest start among the others so far then decides.
    """
    def event(until: Column, order: int, start: Column, part: Column) -> Column:
        return F.struct(until.alias("until"), F.lit(order).alias("order"), start.alias("start"), part.alias("part"))

    def decided(ordered: Column) -> Column:
        first = _scanned(F.transform(ordered, lambda e: e["start"]), F.least)
        kept = F.zip_with(ordered, first, lambda e, start: F.when(
            F.coalesce(start <= e["part"]["end"] + scope, F.lit(False)) == near, e["part"]))
        return F.filter(kept, lambda p: p.isNotNull())

    def compared(own: Column, around: Column) -> Column:
        events = F.concat(
            F.transform(around, lambda o: event(o["end"], 1, o["start"], F.lit(None).cast(_SPANS[6:-1]))),
            F.transform(own, lambda p: event(p["start"] - scope, 0, F.lit(None).cast("int"), p)))
        return F.when((F.size(own) > 0) & (F.size(around) > 0), _bound(F.sort_array(events, asc=False), decided)).otherwise(
            F.array().cast(_SPANS) if near else own)

    return _bound(parts, lambda own: _bound(others, lambda around: compared(own, around)))


def find_secrets(docs: DataFrame, into: str = "secrets", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with a column ``into``: the spans found in each text, ordered by start, then kind.

    A random-looking string is reported when an access id or account name is
    in its scope; an account name when a random-looking string is in its
    scope, or both a certain secret and an endpoint.  Candidates that overlap
    a certain secret add nothing.  A NULL or empty text has no spans.  ``into``
    must be a new column name.
    """
    if into.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the table has a column {into} already")
    source = F.coalesce(column(docs, text), F.lit(""))
    names = {p.kind: unused_name(docs, f"{into}_{p.kind}") for p in (*KINDS, ENDPOINT)}
    certain = unused_name(docs, f"{into}_certain")
    # Each array is a column of its own, so that the planner evaluates it once.
    parts = docs.withColumns({names[p.kind]: matches(source, p, rank) for rank, p in enumerate((*KINDS, ENDPOINT))})
    parts = parts.withColumn(certain, F.concat(*(F.col(names[p.kind]) for p in SECRETS)))
    access, endpoint, identifier, secret = (F.col(names[k]) for k in ("access", "endpoint", "identifier", "secret"))
    parts = parts.withColumns({names["identifier"]: _near(identifier, F.col(certain), -1, near=False),
                               names["secret"]: _near(secret, F.col(certain), -1, near=False)})
    linked_secrets = _near(secret, F.concat(access, identifier), scope)
    alone = _near(identifier, secret, scope, near=False)
    linked_names = F.concat(_near(identifier, secret, scope), _near(_near(alone, F.col(certain), scope), endpoint, scope))
    return parts.withColumn(into, F.sort_array(F.concat(certain, linked_names, linked_secrets))).drop(
        certain, *names.values())


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``; texts without any stay as they are.

    Spans that overlap are replaced together.
    """
    spans, kept = unused_name(docs, "secret_spans"), unused_name(docs, "secret_gaps")
    found = find_secrets(docs, into=spans, text=text)
    source = column(found, text)

    def gaps(own: Column) -> Column:
        """What lies between the spans, as (begin, end), up to the end of the text."""
        ends = _scanned(F.transform(own, lambda s: s["end"]), F.greatest)
        begins = F.concat(F.array(F.lit(0)), ends)
        starts = F.concat(F.transform(own, lambda s: s["start"]), F.array(F.char_length(source)))
        return F.filter(F.zip_with(begins, starts, lambda a, b: F.struct(a.alias("begin"), b.alias("end"))),
                        lambda gap: gap["begin"] <= gap["end"])

    def joined(own: Column) -> Column:
        """The texts of neighbouring gaps; they are taken out of one short piece, since finding an offset takes time."""
        first = own[0]["begin"]
        piece = F.substring(source, first + 1, F.element_at(own, -1)["end"] - first)
        return F.array_join(_bound(piece, lambda p: F.transform(own, lambda gap: F.substring(
            p, gap["begin"] - first + 1, gap["end"] - gap["begin"]))), mask)

    found = found.withColumn(kept, F.when(F.size(spans) > 0, _bound(F.col(spans), gaps)))
    masked = F.array_join(F.transform(_sliced(F.col(kept)), joined), mask)
    columns = [F.when(F.size(spans) > 0, masked).otherwise(source).alias(c) if c == text else column(found, c)
               for c in docs.columns]
    return found.select(*columns)

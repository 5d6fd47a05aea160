"""Penalty points and automatic driving bans.

A new fine adds its points to its driver's score; every fine that leaves the
score above the threshold (10) emits a ban whose duration is the fine's points
validity.  Fines count in arrival order (never date order), a NULL score stays
NULL and never bans, and once above the threshold every later fine bans again.

The per-driver running score is a prefix sum.  A plain window partitioned by
driver would put a hot driver's whole history into one task, so the sum is
segmented: rows are cut into chunks of a fixed width of the order key, chunk
totals are aggregated (partial aggregation), prefix-summed per driver over the
much smaller chunk table, and added to a running sum inside each
(driver, chunk) window.  No task ever holds more than one chunk of one
driver, however skewed the drivers are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger import schemas as S
from roadledger.functions import rules as R
from roadledger.sources.workspace import staged

DEFAULT_CHUNK = 1 << 20

FINE_COLUMNS = ["driver_id", "officer_id", "reason", "points", "points_valid_for", "issued_on", "place"]


# --- running sums ---------------------------------------------------------------

def _chunk_of(order: str, width: int) -> Column:
    return F.expr(f"({order} - pmod({order}, {int(width)})) div {int(width)}")


def running_total(df: DataFrame, key: str, order: str, value: str, out: str,
                  chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``key`` with an
    ``order`` at or before this row's (rows of equal order are taken one at a
    time in an arbitrary but fixed sequence).

    Skew-safe: see the module docstring.
    """
    # Rows without a key or an order position have no running total (the final
    # inner join would drop them anyway).
    with_chunk = df.filter(F.col(key).isNotNull() & F.col(order).isNotNull()).withColumn(
        "_chunk", _chunk_of(order, chunk))
    inside = with_chunk.withColumn(
        "_inside",
        F.sum(value).over(
            Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)),
    )
    # Chunk totals are a partial aggregate: each task sums its rows per
    # (key, chunk) before the small shuffle.
    totals = with_chunk.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    before = totals.select(
        key, "_chunk",
        F.coalesce(
            F.sum("_chunk_total").over(
                Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_before"),
    )
    return inside.join(before, [key, "_chunk"], "inner").withColumn(
        out, F.col("_before") + F.col("_inside")
    ).drop("_chunk", "_before", "_inside")


# --- validity of new fines --------------------------------------------------------

def distinct_arrivals(batch: DataFrame) -> DataFrame:
    """Re-sent rows carry the same arrival_seq and are exact copies: keep one."""
    return batch.dropDuplicates(["arrival_seq"])


def person_keys(people: DataFrame) -> DataFrame:
    """One row per person id with the stored score."""
    return people.select("person_id", "score").dropDuplicates(["person_id"])


def fine_failures(batch: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct batch rows with ``_failures`` (array<struct<column_name, rule>>)
    and the driver's stored score as ``opening_score``.

    A fine is valid when driver and officer are known people, reason and place
    are non-empty and at most 50 bytes, points and validity are present, at
    least 0 and below 10^10, and the date is present.
    """
    keys = person_keys(people)
    drivers = keys.select(F.col("person_id").alias("driver_id"), F.lit(True).alias("_driver_known"),
                          F.col("score").alias("opening_score"))
    # Few officers write many fines, so their ids are made distinct before they meet people.
    officers = batch.select("officer_id").distinct().join(
        people.select(F.col("person_id").alias("officer_id")), "officer_id", "left_semi").withColumn(
        "_officer_known", F.lit(True))
    rows = distinct_arrivals(batch).join(drivers, "driver_id", "left").join(officers, "officer_id", "left")
    checks = []
    for c in FINE_COLUMNS:
        text = c in ("driver_id", "officer_id", "reason", "place")
        checks.append((c, "required", R.is_missing(F.col(c), text)))
    for c in ("reason", "place"):
        checks.append((c, "width", R.over_bytes(F.col(c), S.TEXT_BYTES[c])))
    for c in ("points", "points_valid_for"):
        checks.append((c, "width", R.over_digits(F.col(c), S.NUMBER_LIMITS[c])))
        checks.append((c, "non_negative", R.negative(F.col(c))))
    for c, known in (("driver_id", "_driver_known"), ("officer_id", "_officer_known")):
        present = F.col(c).isNotNull() & (F.col(c) != "")
        checks.append((c, "foreign_key", R.fails(present & F.col(known).isNull())))
    return rows.withColumn("_failures", R.failure_array(checks)).drop("_driver_known", "_officer_known")


def valid_fines(batch: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct batch rows that can be recorded, with ``opening_score``."""
    return fine_failures(batch, people).filter(F.size("_failures") == 0).drop("_failures")


def quarantine_fine_batch(batch: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct batch rows that cannot be recorded, with sorted rule names."""
    return fine_failures(batch, people).filter(F.size("_failures") > 0).select(
        "arrival_seq", "driver_id", "officer_id", R.sorted_rule_names(F.col("_failures")).alias("rules"))


# --- scores and bans ------------------------------------------------------------

def score_fines(valid: DataFrame, order: str = "arrival_seq", threshold: int = S.BAN_THRESHOLD,
                chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``new_score`` (opening score plus running points) and ``banned``."""
    scored = running_total(valid, "driver_id", order, "points", "_running", chunk)
    return scored.withColumn("new_score", F.col("opening_score") + F.col("_running")).withColumn(
        "banned", F.coalesce(F.col("new_score") > F.lit(threshold), F.lit(False))
    ).drop("_running")


def driver_scores(people: DataFrame, batch: DataFrame) -> DataFrame:
    """Every person's score after adding the points of their valid new fines."""
    return with_points(people.select("person_id", "score"), valid_fines(batch, people))


def with_points(people: DataFrame, fines: DataFrame) -> DataFrame:
    """``people`` with the ``points`` of each ``driver_id`` added to their scores (NULL stays NULL)."""
    added = fines.groupBy(F.col("driver_id").alias("person_id")).agg(F.sum("points").alias("_added"))
    score = F.col("score") + F.coalesce(F.col("_added"), F.lit(0).cast("long"))
    return people.join(added, "person_id", "left").withColumn("score", score).select(*people.columns)


def ban_rows(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The ban each banning fine implies (without a ban id), plus any ``keep`` columns."""
    return scored.filter(F.col("banned")).select(
        "arrival_seq", "driver_id", "officer_id", F.lit(S.AUTOMATIC_BAN_REASON).alias("reason"),
        F.col("points_valid_for").alias("duration"), "issued_on", *(keep or []))


def automatic_bans(people: DataFrame, batch: DataFrame, threshold: int = S.BAN_THRESHOLD,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One ban per new valid fine that leaves its driver's score above the threshold."""
    return ban_rows(score_fines(valid_fines(batch, people), threshold=threshold, chunk=chunk))


# --- identities -----------------------------------------------------------------

def max_id(df: DataFrame, column: str) -> int:
    """Largest stored id, 0 for an empty table (a one-value aggregate)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, order: str, out: str, above: int, base_order: int) -> DataFrame:
    """Ids above ``above`` that increase with ``order``: ``above + order - base_order + 1``.

    ``base_order`` is the smallest order value of the batch.  Ids are unique
    while ``order`` is, keep gaps where rows were left out, and need no sort
    or single-partition numbering, so they do not depend on partitioning.
    """
    return df.withColumn(out, F.lit(int(above) - int(base_order) + 1).cast("long") + F.col(order))


def min_order(df: DataFrame, column: str) -> int:
    value = df.agg(F.min(column)).first()[0]
    return int(value) if value is not None else 0


def assign_fine_ids(batch: DataFrame, fines: DataFrame) -> DataFrame:
    """(arrival_seq, fine_id) for each distinct arrival in the batch."""
    arrivals = batch.select("arrival_seq").distinct()
    return assign_ids(arrivals, "arrival_seq", "fine_id", max_id(fines, "fine_id"),
                      min_order(arrivals, "arrival_seq"))


def record_fines_frames(people: DataFrame, fines: DataFrame, bans: DataFrame, batch: DataFrame,
                        order: str = "arrival_seq", threshold: int = S.BAN_THRESHOLD,
                        chunk: int = DEFAULT_CHUNK) -> dict[str, DataFrame]:
    """Everything one batch of new fines changes, as DataFrames.

    Returns ``result`` (arrival_seq, fine_id, driver_id, new_score, banned),
    ``new_fines`` and ``new_bans`` to append, ``people`` with updated scores
    and ``quarantine`` of rows that cannot be recorded.  Fines count in the
    order of the column ``order``.  The checked and the scored fines are
    written once, since every output reuses them.
    """
    checked = staged(fine_failures(batch, people))
    base = min_order(batch, "arrival_seq")
    valid = checked.filter(F.size("_failures") == 0).drop("_failures")
    scored = staged(assign_ids(score_fines(valid, order, threshold, chunk), "arrival_seq", "fine_id",
                               max_id(fines, "fine_id"), base))
    result = scored.select("arrival_seq", "fine_id", "driver_id", "new_score", "banned")
    new_fines = scored.select("fine_id", *FINE_COLUMNS)
    bans_by_arrival = assign_ids(ban_rows(scored, keep=["batch_no"]), "arrival_seq", "ban_id",
                                 max_id(bans, "ban_id"), base).select(
        "ban_id", "driver_id", "officer_id", "reason", "duration", "issued_on", "batch_no", "arrival_seq")
    return {"result": result, "new_fines": new_fines, "new_bans": bans_by_arrival.drop("batch_no", "arrival_seq"),
            "people": with_points(people, scored), "quarantine": quarantine_rows(checked),
            "scored": scored, "checked": checked, "new_bans_by_arrival": bans_by_arrival}


def quarantine_rows(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Checked batch rows that fail a rule, with all fine columns, sorted rule names and any ``keep`` columns."""
    return checked.filter(F.size("_failures") > 0).select(
        "arrival_seq", *FINE_COLUMNS, R.sorted_rule_names(F.col("_failures")).alias("rules"), *(keep or []))


def penalty_replay(fines: DataFrame, people: DataFrame, threshold: int = S.BAN_THRESHOLD,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Rebuild scores from zero over the whole fine history, in fine_id order,
    and list every fine whose running total is above the threshold."""
    known = person_keys(people).select(F.col("person_id").alias("driver_id"))
    history = fines.join(known, "driver_id", "left_semi")
    replayed = running_total(history, "driver_id", "fine_id", "points", "running_score", chunk)
    return replayed.filter(F.col("running_score") > F.lit(threshold)).select(
        "fine_id", "driver_id", "running_score", "officer_id",
        F.col("points_valid_for").alias("duration"), "issued_on")

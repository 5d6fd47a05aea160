"""Bans and penalty points over time, and who recorded the work behind them.

Periods are half-open: a ban or a fine's points hold from their first day up
to, but not including, that day plus their duration.  From ``ENDLESS`` days on
they never end; with a duration of 0 or less they never begin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger import schemas as S

ENDLESS = 9999
REPORT_DATE = dt.date(2026, 10, 31)


def end_of(start: Column, days: Column) -> Column:
    """The first day after a period, NULL if it never ends."""
    return F.when(days < ENDLESS, F.date_add(start, days.cast("int")))


def _quarter(day: Column) -> Column:
    """The first day of a date's quarter."""
    return F.trunc(day, "quarter").cast("date")


def ban_expiry_report(bans: DataFrame, on_date: dt.date = REPORT_DATE) -> DataFrame:
    """The bans running on a date, when each ends and when its driver may drive again."""
    day = F.lit(on_date)
    running = bans.filter((F.col("duration") > 0) & (F.col("issued_on") <= day)).select(
        "ban_id", "driver_id", "issued_on", "duration", end_of(F.col("issued_on"), F.col("duration")).alias("ends_on")
    ).filter(F.col("ends_on").isNull() | (F.col("ends_on") > day))
    drivers = running.groupBy(F.col("driver_id").alias("_driver")).agg(
        F.count("*").alias("driver_bans"),
        F.when(F.count("ends_on") == F.count("*"), F.max("ends_on")).alias("driver_free_on"))
    return running.join(drivers, F.col("driver_id").eqNullSafe(F.col("_driver"))).drop("_driver")


def fines_during_ban(fines: DataFrame, bans: DataFrame) -> DataFrame:
    """Fines of drivers on a day when an earlier ban was in force, with the latest such ban.

    Fines are reduced to days, and bans are cut by quarter and merged where they
    cover the same days of it.  Both meet by driver and quarter, so one driver's
    years are spread over tasks and a quarter costs no more than its days allow.
    A short table of long bans makes many such parts, which the planner can't
    foresee.  Merge joins keep it from collecting them for a broadcast.
    """
    days = fines.select("driver_id", "issued_on", _quarter(F.col("issued_on")).alias("_quarter")).distinct()
    last_day = fines.agg(F.max("issued_on")).first()[0] or dt.date.min
    until = end_of(F.col("issued_on"), F.col("duration"))
    last_banned = F.least(F.date_sub(until, 1), F.lit(last_day))
    cut = bans.filter((F.col("duration") > 1) & (F.col("issued_on") < F.lit(last_day))).select(
        "driver_id", "ban_id", F.col("issued_on").alias("_from"), until.alias("_until"),
        F.explode(F.sequence(_quarter(F.col("issued_on")), _quarter(last_banned), F.expr("INTERVAL 3 MONTHS"))).alias("_quarter"))
    parts = cut.groupBy(
        "driver_id", "_quarter", F.when(F.col("_from") >= F.col("_quarter"), F.col("_from")).alias("_after"),
        F.when(F.col("_until") < F.add_months("_quarter", 3), F.col("_until")).alias("_before"),
    ).agg(F.count("*").alias("_bans"), F.max(F.struct("_from", "ban_id")).alias("_latest"))
    banned = days.join(parts.hint("merge"), ["driver_id", "_quarter"]).filter(
        "(_after IS NULL OR _after < issued_on) AND (_before IS NULL OR issued_on < _before)"
    ).groupBy("driver_id", "issued_on").agg(F.sum("_bans").alias("bans"), F.max("_latest").alias("_latest"))
    return fines.select("fine_id", "driver_id", "issued_on").join(banned.hint("merge"), ["driver_id", "issued_on"]).select(
        "fine_id", "driver_id", "issued_on", "bans", F.col("_latest.ban_id").alias("ban_id"))


def points_over_limit_periods(fines: DataFrame, threshold: int = S.BAN_THRESHOLD) -> DataFrame:
    """When each driver would have been over the ban threshold if points lapsed.

    Points are summed into one change per driver and day first.  The windows
    run over these days, so a frequent offender adds at most a calendar's worth.
    """
    valid = fines.filter("points > 0 AND points_valid_for > 0")
    gained = valid.select("driver_id", F.col("issued_on").alias("day"), "points")
    lapsed = valid.select("driver_id", end_of(F.col("issued_on"), F.col("points_valid_for")).alias("day"),
                          (-F.col("points")).alias("points")).filter("day IS NOT NULL")
    changes = gained.unionByName(lapsed).groupBy("driver_id", "day").agg(F.sum("points").alias("change"))
    order = Window.partitionBy("driver_id").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select("driver_id", "day", F.sum("change").over(so_far).alias("total"),
                            F.lead("day").over(order).alias("next_day"))
    over = F.col("total") > threshold
    starts = over & (F.coalesce(F.lag("total").over(order), F.lit(0)) <= threshold)
    runs = totals.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(so_far))
    return runs.filter(over).groupBy("driver_id", "_run").agg(
        F.min("day").alias("from_date"), F.max(F.struct("day", "next_day")).alias("_last"), F.max("total").alias("peak")
    ).select("driver_id", "from_date", F.date_sub("_last.next_day", 1).alias("to_date"), "peak")


def officer_department_workload(people: DataFrame, registrations: DataFrame, thefts: DataFrame,
                                fines: DataFrame) -> DataFrame:
    """Registrations, thefts and fines that each department recorded per month.

    Work of unknown officers and of people without a department is counted
    under the empty text.  Rows are summed by officer and month before they meet
    ``people``, so a camera unit's fines are a few rows in the join.
    """
    tables = {"registrations": (registrations, "registered_on"), "thefts": (thefts, "stolen_on"),
              "fines": (fines, "issued_on")}
    work = None
    for name, (table, day) in tables.items():
        part = table.select("officer_id", F.trunc(day, "month").alias("month"),
                            *(F.lit(int(name == other)).cast("long").alias(other) for other in tables))
        work = part if work is None else work.unionByName(part)
    by_officer = work.groupBy("officer_id", "month").agg(*(F.sum(name).alias(name) for name in tables))
    departments = people.groupBy(F.col("person_id").alias("officer_id")).agg(F.max("department").alias("department"))
    return by_officer.join(departments, "officer_id", "left").groupBy(
        F.coalesce("department", F.lit("")).alias("department"), "month"
    ).agg(*(F.sum(name).alias(name) for name in tables))

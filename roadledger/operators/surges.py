"""Periods in which a town had more vehicle thefts than its own past explains.

Each month's thefts are compared with the mean of the same calendar month in all
earlier years.  The excess, in units of its usual spread, adds up from month to
month and drains by half a unit (a one-sided CUSUM), so both one wild month and
a long slight rise are noticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAST_YEARS = 3  # that only serve as past
DRAIN, ALARM = 0.5, 5.0


def _levels(months: Column) -> Column:
    """The months of one town, in order, each with the level it reaches."""
    def step(done: Column, m: Column) -> Column:
        before = F.when(F.size(done) > 0, F.element_at(done, -1)["level"]).otherwise(0.0)
        excess = (m["thefts"] - m["expected"]) / F.sqrt(F.greatest(m["expected"], F.lit(1.0)))
        level = F.greatest(F.round(before + excess - DRAIN, 6), F.lit(0.0))
        return F.concat(done, F.array(F.struct(
            m["month"].alias("month"), m["thefts"].alias("thefts"), m["expected"].alias("expected"), level.alias("level"))))

    none = F.array().cast("array<struct<month:date,thefts:bigint,expected:double,level:double>>")
    return F.aggregate(months, none, step)


def theft_surges(thefts: DataFrame) -> DataFrame:
    """(town, from_month, to_month, thefts, expected): one row per surge.

    A surge is a run of months above level 0 that reaches the alarm level; it
    ends with its highest month.  Thefts are counted by town and month first, so
    what one town adds afterwards is bounded by the calendar.
    """
    town = F.trim(F.substring_index("place", ",", -1))
    counts = thefts.filter("stolen_on IS NOT NULL").groupBy(
        town.alias("town"), F.trunc("stolen_on", "month").cast("date").alias("month")).agg(F.count("*").alias("thefts"))
    first, last = thefts.agg(F.min("stolen_on"), F.max("stolen_on")).first()
    if first is None:
        return counts.select("town", F.col("month").alias("from_month"), F.col("month").alias("to_month"), "thefts",
                             F.lit(0.0).alias("expected"))
    calendar = F.sequence(F.lit(first.replace(month=1, day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    towns = counts.select("town").distinct().select("town", F.explode(calendar).alias("month"), F.lit(0).cast("long").alias("thefts"))
    months = towns.unionByName(counts).groupBy("town", "month").agg(F.sum("thefts").alias("thefts"))
    same_month = Window.partitionBy("town", F.month("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    expected = F.sum("thefts").over(same_month) / (F.year("month") - first.year)
    watched = months.withColumn("expected", expected.cast("double")).filter(F.year("month") >= first.year + PAST_YEARS)
    ordered = F.sort_array(F.collect_list(F.struct("month", "thefts", "expected")))
    rows = watched.groupBy("town").agg(ordered.alias("months")).select("town", F.inline(_levels(F.col("months"))))
    so_far = Window.partitionBy("town").orderBy("month")
    runs = rows.withColumn("run", F.sum(F.when(F.col("level") == 0, 1).otherwise(0)).over(so_far)).filter("level > 0")
    peak = F.max(F.struct("level", (-F.unix_date("month")).alias("early"))).over(Window.partitionBy("town", "run"))
    return (runs.withColumn("peak", peak).filter((F.col("peak.level") > ALARM) & (F.unix_date("month") <= -F.col("peak.early")))
            .groupBy("town", "run").agg(F.min("month").alias("from_month"), F.max("month").alias("to_month"),
                                        F.sum("thefts").alias("thefts"), F.sum("expected").alias("expected")).drop("run"))

"""Samples of fines for audit, heavier ones more likely, with unbiased totals.

Priority sampling (Duffield, Lund and Thorup, 2007): every fine gets its points
divided by a uniform number, and the highest priorities are drawn.  The first
priority that misses is the threshold of the whole sample.  Tasks keep only
their own highest priorities, so nothing is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.sources.workspace import staged


def audit_sample_of_fines(fines: DataFrame, size: int = 1000, seed: int = 11) -> DataFrame:
    """``size`` fines (or all, if fewer have points) with the factor that their points count with.

    The uniform numbers are hashed from the seed and the fine, so the same rows
    give the same sample in any order.
    """
    columns = ["fine_id", "driver_id", "officer_id", "points"]
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) / F.lit(float(1 << 53))
    order = [F.desc("priority"), *columns]
    weighed = fines.filter("points > 0").select(*columns, (F.col("points") / uniform).alias("priority"))
    highest = staged(weighed.orderBy(*order).limit(size + 1))
    rows, lowest = highest.agg(F.count("*"), F.min("priority")).first()
    threshold = lowest if rows > size else 0.0
    return highest.orderBy(*order).limit(size).select(
        *columns, F.greatest(F.lit(threshold) / F.col("points"), F.lit(1.0)).alias("factor"))

"""Mixing documents of several sources to target weights.

Each source gets a mean repetition rate: its target share of the mixture
divided by the size it has.  Every document draws a whole number of copies
from a Poisson distribution with that mean, by inverting the distribution at a
uniform number hashed from the document and a seed, so a rerun or a retried
task draws the same.  A high mean is drawn as the sum of several such numbers
with lower means, which has the same distribution.  The copies are then shuffled over the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.common import column, staged, unused_name

MAX_MEAN = 64.0  # of one draw; the distribution's first step is exp(-mean), which must not vanish


def poisson_steps(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution, as an array of doubles.

    Ends where all that follows is below the resolution of a double.
    """
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(
            state["steps"], F.array(F.element_at(state["steps"], -1) + term)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                seed: int = 17, source: str = "source") -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights.

    ``weights`` maps sources to shares of the mixture, by text size; sources
    that it leaves out get none.  Without it a source's share is its size to
    the power ``temperature``, which lifts small sources.  The mixture is as
    large as the documents of all sources that take part.

    A NULL source is a source of its own.  A document's size is its bytes plus
    1, so empty texts take part.  Equal rows draw equal counts.  A source that is
    small for its weight has each document repeated as often as that takes.
    Columns stay as they are; an empty table gives an empty result.
    """
    if weights is not None and (any(w < 0 for w in weights.values()) or sum(weights.values()) <= 0):
        raise ValueError("weights must not be negative, and one must be above zero")
    name, steps = unused_name(docs, "mix_source"), unused_name(docs, "mix_steps")
    copy, order = unused_name(docs, "mix_copy"), unused_name(docs, "mix_order")
    draws, draw = unused_name(docs, "mix_draws"), unused_name(docs, "mix_draw")
    text = F.coalesce(column(docs, "text"), F.lit(""))
    sizes = staged(docs.groupBy(column(docs, source).alias(name)).agg(
        F.sum(F.octet_length(text).cast("double") + 1).alias("size")))
    if weights is None:
        wanted = F.pow("size", F.lit(temperature))
    else:
        wanted = F.lit(0.0)
        for key, weight in weights.items():
            wanted = F.when(F.col(name).eqNullSafe(F.lit(key)), F.lit(float(weight))).otherwise(wanted)
    shares = sizes.withColumn("wanted", wanted).filter("wanted > 0")
    size, all_wanted = shares.agg(F.sum("size"), F.sum("wanted")).first()
    mean = F.col("wanted") * F.lit(size) / F.lit(all_wanted) / F.col("size")
    rates = staged(shares.select(name, mean.alias("mean"), F.ceil(mean / MAX_MEAN).alias(draws)).select(
        name, draws, poisson_steps(F.col("mean") / F.col(draws)).alias(steps)))

    identity = F.xxhash64(F.lit(seed), column(docs, "doc_id"), text)
    identity = F.when(F.col(draw) == 1, identity).otherwise(F.xxhash64(F.col(draw), identity))
    uniform = F.shiftrightunsigned(identity, 11) / F.lit(float(1 << 53))
    count = F.size(F.filter(steps, lambda below: below <= uniform))
    return (docs.join(rates, column(docs, source).eqNullSafe(F.col(name)))
            .withColumn(draw, F.explode(F.sequence(F.lit(1).cast("long"), F.col(draws))))
            .withColumn(copy, F.explode(F.when(count > 0, F.sequence(F.lit(1), count))))
            .withColumn(order, F.xxhash64(identity, F.col(copy)))
            .repartition(order).sortWithinPartitions(order)
            .select(*(column(docs, c) for c in docs.columns)))

"""Exact quantiles of groups of any size, without one task holding a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyclock.functions.durations import idiv


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int], width: int) -> DataFrame:
    """Per group its row count ``n`` and, for each name in ``percents``, its smallest value with at least that percentage of rows at or below.

    Rows are counted by value first.  Sums over ranges of ``width`` show which
    range holds each quantile, and only the values in those ranges are put in
    order.  ``value`` is a whole number; rows without one do not count.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("rows"))
    counts = counts.withColumn("range", idiv(F.col(value), width))
    by_range = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("rows").alias("rows")).select(
        *keys, "range", "rows", F.coalesce(F.sum("rows").over(by_range), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy(*keys)).alias("n"),
    )
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()]))
    need = F.col("q.percent") * F.col("n")
    holding = ranges.withColumn("q", wanted).filter((F.col("before") * 100 < need) & ((F.col("before") + F.col("rows")) * 100 >= need))
    inside = counts.join(holding.select(*keys, "range", "before", "n", "q"), [*keys, "range"])
    by_value = Window.partitionBy(*keys, "q").orderBy(value)
    reached = (F.col("before") + F.sum("rows").over(by_value)) * 100 >= need
    found = inside.withColumn("reached", reached).filter("reached")
    return found.groupBy(*keys).agg(
        F.first("n").alias("n"), *[F.min(F.when(F.col("q.name") == name, F.col(value))).alias(name) for name in percents]
    )

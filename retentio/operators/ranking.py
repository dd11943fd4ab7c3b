"""Exact rank counts over a whole table without a single-partition window.

For every distinct value of a column, ``rank_counts`` gives how many rows
hold a smaller value and how many a larger one. It never sorts the table in
one task:

1. a map-side combined histogram turns rows into (value, rows);
2. approximate quantiles of the distinct values cut them into equal-depth
   buckets (a driver-side list of at most ``buckets`` numbers);
3. rows per bucket (at most ``buckets`` + 1 rows) give each bucket's offset;
4. a window partitioned by bucket adds the counts below each value.

The counts are exact; the quantiles only decide how work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_counts(values: DataFrame, value: str, buckets: int = 256) -> DataFrame:
    """Per distinct non-NULL ``value``: rows (``_n``), rows smaller (``smaller``) and larger (``larger``)."""
    hist = values.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(hist.select(F.col(value).cast("double").alias("_v")).approxQuantile("_v", probs, 0.001)))
    v = F.col(value).cast("double")
    if cuts:
        bucket = F.aggregate(
            F.array(*[F.lit(c) for c in cuts]), F.lit(0),
            lambda acc, c: acc + F.when(c < v, F.lit(1)).otherwise(F.lit(0)),
        )
    else:
        bucket = F.lit(0)
    staged = hist.withColumn("_b", bucket)
    per_bucket = staged.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    below = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_b", F.coalesce(F.sum("_bn").over(below), F.lit(0)).alias("_before")
    )
    total = per_bucket.select(F.sum("_bn")).scalar()
    within = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    joined = staged.join(F.broadcast(offsets), "_b")
    smaller = F.col("_before") + F.coalesce(F.sum("_n").over(within), F.lit(0))
    out = joined.select(value, "_n", smaller.alias("smaller"))
    return out.withColumn("larger", total - F.col("smaller") - F.col("_n"))

"""Row numbers within groups that stay balanced when one group is huge.

A plain ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row
of a key to one task. When one key holds a large share of the data (orders
without a known person all share the NULL person, and one very active buyer
holds a visible slice of all orders) that task becomes the whole job.

``sequence_number`` splits each group by a *bucket*: a coarsening of the
sort order (for example the order date plus the first characters of the
order id). It counts rows per (key, bucket) with a map-side combined
aggregate, turns the counts into per-bucket offsets with a window over the
small count table, and numbers rows inside each (key, bucket) partition.
The result equals the plain window's row number, but no task sees more than
one bucket of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several readers in one plan.

    With a checkpoint folder set on the session (``spark.checkpoint.dir``)
    this is a reliable checkpoint, which also cuts the lineage and survives
    lost executors; otherwise a persisted copy.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[tuple[str, Column]],
    within_bucket: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add ``name``: the 1-based row number of each row within ``keys``.

    ``buckets`` are (name, expression) pairs whose lexicographic order, with
    NULL last, must agree with the full ordering; ``within_bucket`` orders rows
    that share a bucket. Keys and buckets may be NULL.

    Rows are hash-partitioned once by a struct of key and bucket (struct
    equality treats NULL fields as equal). The per-bucket counts, the join
    with their offsets and the final numbering all reuse that one shuffle;
    only the small count table moves again.
    """
    bnames = [b for b, _ in buckets]
    group = list(keys) + bnames
    staged = df.select(
        "*", F.struct(*[F.col(k) for k in keys], *[e.alias(b) for b, e in buckets]).alias("_grp")
    ).repartition("_grp")
    # Counting a struct of every column (never NULL, so it counts rows) keeps
    # this branch's input identical to the row branch's, so Spark computes
    # and shuffles the input once and reuses that exchange for both.
    every = F.struct(*[F.col(c) for c in staged.columns])
    counts = staged.groupBy("_grp").agg(F.count(every).alias("_rows"))
    before = (
        Window.partitionBy(*[F.col(f"_grp.{k}") for k in keys])
        .orderBy(*[F.asc_nulls_last(f"_grp.{b}") for b in bnames])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        "_grp", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    joined = staged.join(offsets, "_grp", "inner")
    inner = Window.partitionBy("_grp").orderBy(*within_bucket)
    out = joined.withColumn(name, (F.row_number().over(inner) + F.col("_offset")).cast("int"))
    return out.drop("_grp", "_offset")

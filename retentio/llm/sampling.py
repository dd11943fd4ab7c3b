"""Bounded training samples and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1_000_000


def bounded_sample(rows: DataFrame, stratum: str, key: str, size: int) -> DataFrame:
    """About `size` rows of each value of `stratum`, or all where there are fewer.

    Rows are picked by a hash of `key`, so the choice does not depend on
    partitioning. Rows with a NULL stratum are left out. The result is meant
    for training a small model on the driver, so its size is capped at twice
    the expected one for each value of `stratum`, however often a key repeats.
    """
    rows = rows.where(F.col(stratum).isNotNull())
    totals = {row[0]: row[1] for row in rows.groupBy(stratum).count().collect()}
    picked = None
    for value, total in sorted(totals.items()):
        slot = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(HASH_STEPS))
        part = rows.where((F.col(stratum) == F.lit(value)) & (slot < F.lit(HASH_STEPS * size / total))).limit(2 * size)
        picked = part if picked is None else picked.unionByName(part)
    return rows.limit(0) if picked is None else picked


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in one of `folds` folds, dealt by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))

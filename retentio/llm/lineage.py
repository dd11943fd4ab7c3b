"""Saved intermediate results that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame


def saved(rows: DataFrame) -> DataFrame:
    """`rows`, computed once and written to the session's checkpoint folder.

    The folder is the one named in spark.checkpoint.dir. Where that is unset,
    as on a single machine, a folder in the warehouse is used.
    """
    session = rows.sparkSession
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{session.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return rows.checkpoint()

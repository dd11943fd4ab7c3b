"""Publishing tables that are replaced whole, atomically and restart-safely.

Each publish writes a new version folder ``{root}/{database}.db/{name}/v<number>-<id>``
and only then points the catalog table at it. Spark's file commit writes
``_SUCCESS`` last, so a version without it is an interrupted write and is
never used; readers and re-registrations pick the newest committed version.
A failed or stopped load therefore leaves the previous table in place, and
rerunning a job gives the same tables.

``root`` defaults to the session's ``spark.sql.warehouse.dir``, which a
cluster points at shared storage. Old versions are kept; nothing here
deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, else one under the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return warehouse_root(spark) + "/_checkpoints"


def table_folder(spark: SparkSession, database: str, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{database}.db/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Committed version folders under a folder, oldest first."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        child = st.getPath()
        if st.isDirectory() and child.getName().startswith("v"):
            if fs.exists(child.suffix("/_SUCCESS")):
                out.append(child.toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def next_number(names: list[str]) -> int:
    """The number after the highest one in version folder names, so order never depends on a clock."""
    return max((int(name.rstrip("/").rsplit("/", 1)[-1][1:21]) for name in names), default=0) + 1


def file_states(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of the files that match, and of those inside matching folders."""
    fs, path = _fs(spark, pattern)
    found = []
    for entry in fs.globStatus(path) or []:
        inner = fs.listStatus(entry.getPath()) if entry.isDirectory() else [entry]
        found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in inner]
    return sorted(found)


def latest_version(spark: SparkSession, database: str, name: str, root: str | None = None) -> str | None:
    versions = committed_versions(spark, table_folder(spark, database, name, root))
    return versions[-1] if versions else None


def _quote(name: str) -> str:
    return f"`{name}`"


def register(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Point ``database.name`` at a committed version (create or switch)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    full = f"{_quote(database)}.{_quote(name)}"
    exists = spark.catalog.tableExists(f"{database}.{name}")
    if exists and spark.table(full).schema != spark.read.parquet(location).schema:
        # A new version with other columns: the entry is recreated, since
        # switching the location would keep the old column list.
        spark.sql(f"DROP TABLE {full}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")


def publish(df: DataFrame, database: str, name: str, root: str | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``database.name`` and switch the table to it.

    Returns the version folder. The previous version stays readable until
    the new one is committed.
    """
    spark = df.sparkSession
    folder = table_folder(spark, database, name, root)
    number = next_number(committed_versions(spark, folder))
    version = f"{folder}/v{number:020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    register(spark, database, name, version)
    return version


def append(df: DataFrame, database: str, name: str, root: str | None = None) -> None:
    """Add the rows of ``df`` to ``database.name``, which is created if there is none.

    A stopped append leaves no rows behind; a repeated one adds copies.
    """
    spark = df.sparkSession
    location = latest_version(spark, database, name, root)
    if location is None:
        publish(df, database, name, root)
        return
    df.write.mode("append").parquet(location)
    register(spark, database, name, location)
    spark.catalog.refreshTable(f"{database}.{name}")


def open_table(spark: SparkSession, database: str, name: str, root: str | None = None) -> DataFrame | None:
    """The newest committed version of a published table, or None if there is none.

    Re-registers the table in the catalog, so a new session sees tables an
    earlier session published.
    """
    version = latest_version(spark, database, name, root)
    if version is None:
        return None
    register(spark, database, name, version)
    return spark.read.parquet(version)

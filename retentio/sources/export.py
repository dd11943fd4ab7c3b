"""Loading the raw export files into raw tables.

Each file is read with its declared schema (no inference, so zip codes
keep their leading zeros), column names are lower-cased, the export's
missing-value tokens become NULL in text columns, and the table is
replaced whole through a versioned publish: a load that fails leaves the
previous table in place, and a rerun gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions import expressions as X
from retentio.sources import catalog
from retentio.sources.raw import RAW_SCHEMAS, RAW_TABLES

# Tables whose text may hold quoted line breaks; only these need multi-line CSV parsing,
# which reads each file in one piece.
MULTILINE_TABLES = frozenset({"raw_order_reviews"})


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False, null_token: str | None = None) -> DataFrame:
    """A headed CSV file with doubled-quote escapes, typed by ``schema`` when given.

    Outer blanks are kept. Without ``null_token`` an empty field is NULL;
    with it, only that token is NULL and empty text stays empty.
    """
    reader = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
    )
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def normalize_column_case(df: DataFrame, case: str = "lower") -> DataFrame:
    """Column names in lower (or upper) case."""
    names = [c.lower() if case == "lower" else c.upper() for c in df.columns]
    return df.toDF(*names)


def missing_to_null(df: DataFrame, tokens=X.MISSING_TOKENS) -> DataFrame:
    """NULL for missing-value tokens in text columns and NaN in float columns; all else unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            out.append(X.missing_to_null(c, tokens).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.nanvl(c, F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                null_token: str | None = None) -> DataFrame:
    """One raw export file, read with the table's declared schema.

    ``null_token`` is the text a CSV export writes for NULL, if it uses one.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "csv":
        df = csv_scan(spark, path, schema, multiline=name in MULTILINE_TABLES, null_token=null_token)
    else:
        df = spark.read.schema(schema).parquet(path)
    return missing_to_null(normalize_column_case(df))


def replace_table(df: DataFrame, database: str, name: str, root: str | None = None) -> DataFrame:
    """Replace ``database.name`` whole with ``df``; returns (table, rows) counted from what was written."""
    version = catalog.publish(df, database, name, root)
    written = df.sparkSession.read.parquet(version)
    return written.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))


def manifest_ingest(spark: SparkSession, manifest: dict[str, str], database: str = "raw",
                    fmt: str = "parquet", root: str | None = None,
                    null_token: str | None = None) -> DataFrame:
    """Load each ``{table: path}`` entry into ``database.table``; one row per table with its row count.

    Every file is checked to be readable with its schema before anything is
    replaced, so one bad file fails the job without dropping any table.
    """
    frames = {}
    for name, path in manifest.items():
        df = read_export(spark, path, name, fmt, null_token)
        df.limit(1).collect()
        frames[name] = df
    reports = [replace_table(df, database, name, root) for name, df in frames.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def export_manifest(folder: str, fmt: str = "parquet", tables=RAW_TABLES) -> dict[str, str]:
    """``{table: path}`` for the nine raw tables of an export folder."""
    return {t: f"{folder.rstrip('/')}/{t}.{fmt}" for t in tables}


def raw_ingest(spark: SparkSession, folder: str, database: str = "raw", fmt: str = "parquet",
               root: str | None = None) -> DataFrame:
    """Load the nine raw export files of ``folder`` into ``database``."""
    return manifest_ingest(spark, export_manifest(folder, fmt), database, fmt, root)


NULL_TOKEN = "\\N"


def write_csv_export(df: DataFrame, path: str, null_token: str = NULL_TOKEN) -> str:
    """Write ``df`` as a headed CSV export: every field quoted, quotes doubled, NULL as ``null_token``."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
       .option("quoteAll", True).option("emptyValue", '""').option("nullValue", null_token)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


# Expected result of exporting raw_order_reviews to CSV and reading it back.
CSV_SCAN_SQL = "SELECT * FROM raw_order_reviews"

"""Sources: CSV round trips, column-name case and missing-value tokens."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from retentio.plans import jobs
from retentio.sources import export
from retentio.sources.raw import RAW_SCHEMAS, read_raw
from tests.conftest import normalized_rows


def test_csv_round_trip_keeps_text_and_zip_codes(spark, odd):
    for table in ("raw_order_reviews", "raw_customers", "raw_geolocation"):
        back = jobs.csv_scan(spark, odd, table)
        original = read_raw(spark, odd, table)
        assert back.schema == original.schema
        assert normalized_rows(back.collect()) == normalized_rows(original.collect()), table


def test_missing_tokens_and_case(spark):
    # Made-up rows: the export's missing tokens, a NaN and upper-case headers.
    df = spark.createDataFrame(
        [("", "NA", float("nan"), " a "), ("x", None, 1.5, "NA ")],
        "CITY string, STATE string, LAT double, NOTE string",
    )
    out = export.missing_to_null(export.normalize_column_case(df))
    assert out.columns == ["city", "state", "lat", "note"]
    assert [tuple(r) for r in out.collect()] == [(None, None, None, " a "), ("x", None, 1.5, "NA ")]


def test_csv_ingest_with_declared_schema(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/customers"
    export.write_csv_export(read_raw(spark, sf001, "raw_customers"), path, null_token="")
    loaded = export.read_export(spark, path, "raw_customers", fmt="csv")
    assert loaded.schema == RAW_SCHEMAS["raw_customers"]
    zips = {r[0] for r in loaded.select("customer_zip_code_prefix").collect() if r[0] is not None}
    assert zips and all(len(z) == 5 for z in zips)
    assert isinstance(loaded.schema["customer_zip_code_prefix"].dataType, T.StringType)


def test_csv_ingest_of_every_raw_table(spark, odd):
    from retentio.sources.raw import RAW_TABLES

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = {}
    for t in RAW_TABLES:
        path = f"{folder}/{t}.csv"
        export.write_csv_export(read_raw(spark, odd, t), path, null_token="")
        manifest[t] = path
    report = {r["table"]: r["rows"] for r in export.manifest_ingest(spark, manifest, "test_csv_raw", fmt="csv").collect()}
    for t in RAW_TABLES:
        original = export.missing_to_null(read_raw(spark, odd, t))
        loaded = spark.table(f"test_csv_raw.{t}")
        assert report[t] == original.count()
        assert normalized_rows(loaded.collect()) == normalized_rows(original.collect()), t

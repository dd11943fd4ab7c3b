"""Jobs read only the tables they need: they run in a folder that holds nothing else."""

from __future__ import annotations

import shutil

import pytest

from retentio.plans import jobs

ORDERS = ("raw_orders", "raw_customers")


@pytest.mark.parametrize(("job", "tables"), [
    (jobs.customer_lifecycle_monthly, ORDERS),
    (jobs.retention_by_channel, (*ORDERS, "raw_acquisitions")),
    (jobs.return_curve_by_channel, (*ORDERS, "raw_acquisitions")),
    (jobs.late_order_restatement, ("raw_orders", "raw_order_items")),
    (jobs.lifetime_value_forecast, (*ORDERS, "raw_order_items")),
])
def test_job_runs_on_its_tables_alone(spark, sf001, tmp_path, job, tables):
    for name in tables:
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() > 0

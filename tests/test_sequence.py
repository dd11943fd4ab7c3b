"""The bucketed sequence number equals a plain row number, hot and NULL keys included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from retentio.operators.history import number_orders


def test_bucketed_numbers_equal_plain_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        # Made-up orders: one hot person, a NULL person and many small ones.
        person = "hot" if i % 3 == 0 else (None if i % 11 == 0 else f"p{rnd.randint(0, 300)}")
        day = None if i % 17 == 0 else f"2022-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)}"
        rows.append((person, f"{rnd.getrandbits(128):032x}", day))
    df = spark.createDataFrame(rows, "customer_id string, order_id string, d string").select(
        "customer_id", "order_id", F.to_date("d").alias("order_date")
    )
    got = number_orders(df).select("order_id", "order_number")
    w = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("order_date"), "order_id")
    want = df.select("order_id", F.row_number().over(w).alias("order_number"))
    assert sorted(got.collect()) == sorted(want.collect())

"""Channel attribution, compared with paths written out one by one."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.operators import attribution, staging
from retentio.plans import jobs
from retentio.sources.raw import RAW_SCHEMAS, RawTables


def plain_paths(touches: set, purchases: list) -> list[list]:
    """All paths: one for each purchase with touches before it, and one for touches that no purchase followed."""
    ways, bought = defaultdict(list), defaultdict(list)
    for person, at, channel, _ in sorted(touches, key=lambda t: t[:2]):
        ways[person].append((at, channel))
    for person, at in purchases:
        bought[person].append(at)
    paths = []
    for person, way in ways.items():
        counted = [at for at in bought[person] if way[0][0] <= at]
        paths += [["start", *(("c", c) for t, c in way if t <= at), "order"] for at in counted]
        if not counted or way[-1][0] > max(counted):
            paths.append(["start", *(("c", c) for _, c in way), "none"])
    return paths


def plain_credit(touches: set, paths: list[list]) -> dict:
    """touches, removal effect and orders of each channel, by following the chain for many steps."""
    moves = Counter(pair for path in paths for pair in zip(path, path[1:], strict=False))
    places = sorted({p for path in paths for p in path}, key=repr)
    number = {p: i for i, p in enumerate(places)}

    def chance(removed=None):
        step = np.zeros((len(places), len(places)))
        for (a, b), n in moves.items():
            step[number[a], number["none" if b == removed and "none" in number else b]] += n
        if removed and "none" not in number:
            step[:, number[removed]] = 0
        totals = np.array([sum(n for (a, _), n in moves.items() if a == p) for p in places])
        step = np.divide(step, totals[:, None], out=np.zeros_like(step), where=totals[:, None] > 0)
        for end in ("order", "none"):
            if end in number:
                step[number[end], number[end]] = 1
        return np.linalg.matrix_power(step, 2**20)[number["start"], number["order"]] if "order" in number else 0.0

    whole = chance()
    counts = Counter(t[2] for t in touches)
    effects = {c: 1 - chance(("c", c)) / whole if whole else 0.0 for c in counts}
    orders, total = sum(path[-1] == "order" for path in paths), sum(effects.values())
    return {c: (n, effects[c], orders * effects[c] / total if total else 0.0) for c, n in counts.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_credit_equals_paths_written_out(spark, request, tables):
    raw = RawTables(spark, folder := request.getfixturevalue(tables))
    touches = {tuple(r) for r in raw.acquisitions.collect()}
    orders = staging.current_orders(raw.orders, with_versions=False).where("order_status != 'canceled' AND order_purchase_timestamp IS NOT NULL")
    persons = staging.clean_customers(raw.customers).select("customer_id", "customer_unique_id")
    purchases = [tuple(r) for r in orders.join(persons, "customer_id").select("customer_unique_id", "order_purchase_timestamp").collect()]
    expected = plain_credit(touches, plain_paths(touches, purchases))
    got = {r.channel: (r.touches, r.removal_effect, r.attributed_orders) for r in jobs.channel_attribution(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for channel, values in expected.items():
        assert got[channel] == pytest.approx(values, rel=1e-6, abs=1e-9)


def test_without_orders_no_channel_gets_credit(spark):
    touches = spark.createDataFrame([("a", "2023-01-01 00:00:00", "email", "US"), ("a", "2023-01-02 00:00:00", None, "US")], RAW_SCHEMAS["raw_acquisitions"])
    customers = spark.createDataFrame([], "customer_id string, customer_unique_id string")
    rows = attribution.channel_attribution(spark.createDataFrame([], RAW_SCHEMAS["raw_orders"]), customers, touches).collect()
    assert {tuple(r) for r in rows} == {("email", 1, 0.0, 0.0), (None, 1, 0.0, 0.0)}


def test_audience_estimates_are_close(spark, sf001):
    periods = (("2022-01-01", "2022-12-31"), ("2022-07-01", "2023-12-31"))
    got = {r[0]: r[1:] for r in jobs.audience_overlap(spark, sf001, *periods).collect()}
    facts = jobs.market_order_facts(spark, sf001).where("order_date IS NOT NULL")
    persons = facts.groupBy("state", "customer_unique_id").agg(*(F.bool_or(F.col("order_date").between(*period)).alias(n) for n, period in zip("ab", periods, strict=True)))
    exact = persons.where("a OR b").groupBy("state").agg(F.count_if("a"), F.count_if("b"), F.count_if(F.col("a") & F.col("b")), F.count("*")).collect()
    assert got.keys() == {r[0] for r in exact}
    for state, *counts, either in exact:
        assert got[state] == pytest.approx(tuple(counts), abs=max(0.05 * either, 1e-9))
    same = jobs.audience_overlap(spark, sf001, periods[0], periods[0]).collect()
    assert all(r.customers_a == r.customers_b == r.customers_both for r in same)

"""Approximate queries within their tolerances; text cleanup against a plain-Python version."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from retentio.plans import jobs
from retentio.sources.raw import read_raw


def test_approx_distinct_customers(spark, sf001):
    exact = {(r["market"], r["month"]): r["unique_customers"]
             for r in jobs._market_performance(spark, sf001).collect()}
    approx = {(r["market"], r["month"]): r["approx_customers"]
              for r in jobs.approx_distinct_customers(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_tolerance(spark, sf001):
    from retentio.operators import markets

    facts = markets.market_order_facts(
        read_raw(spark, sf001, "raw_orders"), read_raw(spark, sf001, "raw_customers"),
        read_raw(spark, sf001, "raw_order_items"),
    ).where(F.col("order_revenue").isNotNull())
    values: dict = {}
    for r in facts.select("state", "order_revenue").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        vs = sorted(values[r["market"]])
        n = len(vs)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1


def test_approx_top_sellers(spark, sf001):
    lines = read_raw(spark, sf001, "raw_order_items").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").distinct()
    counts = Counter(r[0] for r in lines.select("seller_id").collect())
    total = sum(counts.values())
    got = {r["seller_id"]: r["lines_estimate"] for r in jobs.approx_top_sellers(spark, sf001).collect()}
    for s, n in counts.items():
        if n >= 0.01 * total:
            assert s in got
        if n < 0.005 * total:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * total


def _strip(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))


def test_city_name_cleanup_matches_plain_python(spark, odd):
    rows = []
    for t, city, state in (("raw_customers", "customer_city", "customer_state"),
                           ("raw_sellers", "seller_city", "seller_state"),
                           ("raw_geolocation", "geolocation_city", "geolocation_state")):
        for r in read_raw(spark, odd, t).select(city, state).collect():
            if r[0] is not None:
                rows.append(((r[1].strip().upper() if r[1] is not None else None), r[0]))
    written = Counter(rows)
    forms: Counter = Counter()
    key_of = {}
    for (st, city), n in written.items():
        form = city.strip().lower()
        key = _strip(re.sub(r"[ \t\n\x0b\f\r]+", " ", form))
        key_of[(st, city)] = (st, key, form)
        forms[(st, key, form)] += n
    best = {}
    for (st, key, form), n in forms.items():
        cur = best.get((st, key))
        if cur is None or (-n, form) < (-cur[1], cur[0]):
            best[(st, key)] = (form, n)
    expected = {(st, city): (best[(st, key)][0], written[(st, city)])
                for (st, city), (st_, key, form) in key_of.items()}
    got = {(r["state_code"], r["city"]): (r["canonical"], r["rows"])
           for r in jobs.city_name_cleanup(spark, odd).collect()}
    assert got == expected


def test_channel_attribution_sums_to_cohort_retention(spark, sf001):
    split = jobs.retention_by_channel(spark, sf001)
    summed = split.groupBy("cohort_month", "months_since_first_purchase").agg(
        F.sum("active_customers").alias("s")
    )
    plain = jobs._cohort_retention(spark, sf001)
    got = {(r[0], r[1]): r[2] for r in summed.collect()}
    want = {(r[0], r[1]): r[2] for r in plain.collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_blocked_pairs_equal_plain_pairs(spark):
    from itertools import combinations

    from retentio.operators.products import frequent_product_pairs

    # Made-up baskets: one huge order split into many blocks, plus small ones.
    rows = [("big", f"p{i:03d}") for i in range(60)]
    rows += [(f"o{k}", f"p{(k * 7 + j) % 60:03d}") for k in range(40) for j in range(4)]
    rows += [("o1", "p001"), ("o1", "p001")]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r[0], r[1]): r[2] for r in frequent_product_pairs(df, min_orders=2, block_size=7).collect()}
    baskets: dict = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    counts: dict = {}
    for ps in baskets.values():
        for a, b in combinations(sorted(ps), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    items = {p: sum(p in ps for ps in baskets.values()) for ps in baskets.values() for p in ps}
    want = {k: v for k, v in counts.items() if v >= 2 and items[k[0]] >= 2 and items[k[1]] >= 2}
    assert got == want

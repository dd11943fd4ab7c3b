"""Per-person marts: lifetime value, home state and repeat purchase rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators import staging
from retentio.operators.history import number_orders
from retentio.operators.retention import positioned
from retentio.operators.sequence import materialize, sequence_number
from retentio.operators.staging import with_staging


def customer_lifetime_value(facts: DataFrame) -> DataFrame:
    """Per person: orders, first and last order date, lifetime revenue and a repeat flag.

    The NULL person (orders without a customer row) is one row of its own.
    Orders are unique in the history, so counting them equals counting
    distinct order ids; the aggregate is combined on the map side, which
    keeps a huge person cheap.
    """
    return facts.groupBy(F.col("customer_id").alias("customer_unique_id")).agg(
        F.count("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        X.money(F.sum("order_revenue")).alias("lifetime_value"),
    ).withColumn("is_repeat_customer", X.repeat_flag("total_orders"))


def customer_home_state(customers: DataFrame) -> DataFrame:
    """One city and state per person, from the person's smallest customer id.

    ``min`` over a struct led by ``customer_id`` picks that row in one
    map-side combined aggregate. NULL city or state stays NULL.
    """
    best = customers.groupBy("customer_unique_id").agg(
        F.min(F.struct("customer_id", "city", "state")).alias("_first")
    )
    return best.select("customer_unique_id", F.col("_first.city").alias("city"),
                       F.col("_first.state").alias("state"))


def repeat_purchase_rate(clv: DataFrame, home: DataFrame) -> DataFrame:
    """Per home state: persons, repeat buyers, repeat rate in percent, mean lifetime value.

    The NULL person and persons without a home state fall in the NULL state;
    the NULL person counts in the repeat sum and the mean but not in the
    number of persons, so that rate can exceed 100.
    """
    joined = clv.join(home.select("customer_unique_id", "state"), "customer_unique_id", "left")
    agg = joined.groupBy("state").agg(
        F.count("customer_unique_id").alias("total_customers"),
        F.sum("is_repeat_customer").cast("bigint").alias("repeat_customers"),
        X.money(F.sum("lifetime_value")).alias("_lv"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "state",
        "total_customers",
        "repeat_customers",
        X.ratio(F.col("repeat_customers").cast("decimal(20,0)"), "total_customers",
                scale_by=100).alias("repeat_rate_pct"),
        X.ratio("_lv", "_rows").alias("avg_lifetime_value"),
    )


def states_by_repeat_rate(repeat: DataFrame) -> DataFrame:
    """Repeat-rate rows ranked by rate (NULL first), then state (NULL last)."""
    return positioned(
        repeat, [F.desc_nulls_first("repeat_rate_pct"), F.asc_nulls_last("state")]
    )


def repeat_purchase_interval(facts: DataFrame) -> DataFrame:
    """Distribution of days between a person's first and second dated kept order.

    Works on per-(person, day) order counts, which are bounded by the calendar
    per person: the gap is 0 when the first day has two orders, else the
    distance to the second distinct day.
    """
    days = (
        facts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    firsts = days.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "n")).alias("_d1"),
        F.count(F.lit(1)).alias("_days"),
    )
    second_day = (
        days.join(firsts.select("customer_id", F.col("_d1.order_date").alias("_first")), "customer_id")
        .where(F.col("order_date") > F.col("_first"))
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("_second"))
    )
    gaps = firsts.join(second_day, "customer_id", "left").select(
        F.when(F.col("_d1.n") >= 2, F.lit(0))
        .otherwise(F.date_diff("_second", F.col("_d1.order_date")))
        .cast("int")
        .alias("gap_days")
    )
    return gaps.where(F.col("gap_days").isNotNull()).groupBy("gap_days").agg(
        F.count(F.lit(1)).alias("persons")
    )


_CLV_CTES = """
clv AS (
    SELECT customer_id AS customer_unique_id, count(DISTINCT order_id) AS total_orders,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           CAST(sum(order_revenue) AS DECIMAL(38,2)) AS lifetime_value,
           CAST(CASE WHEN count(DISTINCT order_id) > 1 THEN 1 ELSE 0 END AS INTEGER)
               AS is_repeat_customer
    FROM history GROUP BY customer_id
),
home AS (
    SELECT customer_unique_id, city, state FROM stg_customers
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) = 1
)"""

_REPEAT_CTES = _CLV_CTES + f""",
repeat AS (
    SELECT h.state, count(DISTINCT c.customer_unique_id) AS total_customers,
           CAST(sum(c.is_repeat_customer) AS BIGINT) AS repeat_customers,
           {S.percent('sum(c.is_repeat_customer)', 'count(DISTINCT c.customer_unique_id)')}
               AS repeat_rate_pct,
           {S.money_per_count('sum(c.lifetime_value)', 'count(*)')} AS avg_lifetime_value
    FROM clv c LEFT JOIN home h ON c.customer_unique_id = h.customer_unique_id
    GROUP BY h.state
)"""

CUSTOMER_LIFETIME_VALUE_SQL = with_staging(_CLV_CTES + "\nSELECT * FROM clv")

CUSTOMER_HOME_STATE_SQL = with_staging(_CLV_CTES + "\nSELECT * FROM home")

REPEAT_PURCHASE_RATE_SQL = with_staging(_REPEAT_CTES + "\nSELECT * FROM repeat")

STATES_BY_REPEAT_RATE_SQL = with_staging(_REPEAT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY repeat_rate_pct DESC NULLS FIRST, state ASC NULLS LAST)
           AS INTEGER) AS position, *
FROM repeat
""")

REPEAT_PURCHASE_INTERVAL_SQL = with_staging("""
dated AS (
    SELECT customer_id, order_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn
    FROM history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT CAST(b.order_date - a.order_date AS INTEGER) AS gap_days, count(*) AS persons
FROM dated a JOIN dated b ON a.customer_id = b.customer_id AND a.rn = 1 AND b.rn = 2
GROUP BY 1
""")


def rfm_scores(facts: DataFrame, buckets: int = 256) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every known person.

    A score is 1 + floor(5 * k / n) where k counts persons with a strictly
    larger recency (or strictly smaller frequency or spend) and n counts all
    persons, so ties share a score. The counts come from ``rank_counts``,
    which ranks the whole table exactly without a single-partition window.
    """
    from retentio.operators.ranking import rank_counts

    clv = customer_lifetime_value(facts).where(F.col("customer_unique_id").isNotNull())
    as_of = facts.select(F.max("order_date")).scalar()
    people = clv.select(
        "customer_unique_id",
        F.date_diff(as_of, F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("lifetime_value").alias("monetary"),
    )
    people = materialize(people)
    n = people.select(F.count(F.lit(1))).scalar()

    def score(k: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(k) / n)).cast("int")

    r = rank_counts(people, "recency_days", buckets).select("recency_days", F.col("larger").alias("_r"))
    f = rank_counts(people, "frequency", buckets).select("frequency", F.col("smaller").alias("_f"))
    m = rank_counts(people, "monetary", buckets).select("monetary", F.col("smaller").alias("_m"))
    j = people.join(r, "recency_days", "left").join(f, "frequency", "left").join(m, "monetary", "left")
    return j.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"),
    )


def customer_order_gaps(dated: DataFrame) -> DataFrame:
    """Distribution of days between consecutive dated kept orders of a person.

    Consecutive means neighbouring order numbers; the pairs come from an
    equi-join on (person, number), so a very active person is spread over
    many tasks.
    """
    o = dated.select("customer_id", "order_number", "order_date")
    nxt = o.select(
        "customer_id", (F.col("order_number") - 1).alias("order_number"),
        F.col("order_date").alias("_next_date"),
    )
    pairs = o.join(nxt, ["customer_id", "order_number"])
    return pairs.groupBy(
        F.date_diff("_next_date", "order_date").cast("int").alias("gap_days")
    ).agg(F.count(F.lit(1)).alias("pairs"))


def cohort_retention_by_state(facts: DataFrame, home: DataFrame) -> DataFrame:
    """Cohort retention counts per home state (full name; no home state is a NULL group)."""
    from retentio.operators.retention import cohort_activity

    act = cohort_activity(facts).where(F.col("months_since_first_purchase") >= 0)
    j = act.join(
        home.select(F.col("customer_unique_id").alias("customer_id"), "state"), "customer_id", "left"
    )
    return j.groupBy("state", "cohort_month", "months_since_first_purchase").agg(
        F.count("customer_id").alias("active_customers")
    )


def dated_orders_with_state(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Each known person's dated kept orders in sequence, with the order's own state code."""
    orders = staging.clean_orders(raw_orders)
    cust = staging.clean_customers(raw_customers).select("customer_id", "customer_unique_id", "state_code")
    j = orders.join(cust, "customer_id", "left").select(
        F.col("customer_unique_id").alias("customer_id"), "order_id", "order_date", "state_code"
    )
    numbered = number_orders(j)
    return numbered.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def person_state_history(dated: DataFrame) -> DataFrame:
    """Per person, one row per unbroken run of orders from the same state.

    Dated orders come first in a person's numbering, so the previous dated
    order is ``order_number - 1``; runs are found with equi-joins on
    (person, number) and numbered with the bucketed sequence number, so a
    very active person never lands in one task.
    """
    o = materialize(dated.select(
        F.col("customer_id").alias("customer_unique_id"), "order_number", "order_date", "state_code"
    ))
    prev = o.select(
        "customer_unique_id", (F.col("order_number") + 1).alias("order_number"),
        F.col("state_code").alias("_prev_state"), F.lit(True).alias("_has_prev"),
    )
    marked = o.join(prev, ["customer_unique_id", "order_number"], "left")
    starts = marked.where(
        F.col("_has_prev").isNull() | ~F.col("state_code").eqNullSafe(F.col("_prev_state"))
    ).select("customer_unique_id", "order_number", "order_date", "state_code")
    runs = sequence_number(
        starts, keys=["customer_unique_id"],
        buckets=[("_blk", (F.col("order_number") / 4096).cast("int"))],
        within_bucket=[F.col("order_number")], name="run_number",
    )
    following = runs.select(
        "customer_unique_id", (F.col("run_number") - 1).alias("run_number"),
        F.col("order_date").alias("valid_to"), F.col("order_number").alias("_next_start"),
    )
    totals = o.groupBy("customer_unique_id").agg(F.max("order_number").alias("_last"))
    j = runs.join(following, ["customer_unique_id", "run_number"], "left").join(totals, "customer_unique_id")
    end = F.coalesce(F.col("_next_start"), F.col("_last") + 1)
    return j.select(
        "customer_unique_id", "run_number", "state_code",
        F.col("order_date").alias("valid_from"), "valid_to",
        (end - F.col("order_number")).cast("bigint").alias("orders"),
        F.col("valid_to").isNull().alias("is_current"),
    )


RFM_SCORES_SQL = with_staging(_CLV_CTES + """,
p AS (
    SELECT customer_unique_id,
           CAST((SELECT max(order_date) FROM history) - last_order_date AS INTEGER) AS recency_days,
           total_orders AS frequency, lifetime_value AS monetary
    FROM clv WHERE customer_unique_id IS NOT NULL
),
r AS (
    SELECT *, (SELECT count(*) FROM p) AS n,
           rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1 AS larger_r,
           rank() OVER (ORDER BY frequency) - 1 AS smaller_f,
           rank() OVER (ORDER BY monetary) - 1 AS smaller_m
    FROM p
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(CASE WHEN recency_days IS NOT NULL THEN 1 + (5 * larger_r) // n END AS INTEGER) AS r_score,
       CAST(1 + (5 * smaller_f) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * smaller_m) // n AS INTEGER) AS m_score
FROM r
""")

PERSON_STATE_HISTORY_SQL = with_staging("""
o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_date, c.state_code,
           row_number() OVER (PARTITION BY c.customer_unique_id
                              ORDER BY o.order_date ASC NULLS LAST, o.order_id) AS n
    FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
),
d AS (
    SELECT *, lag(state_code) OVER w AS prev_state, lag(n) OVER w AS prev_n FROM o
    WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY n)
),
g AS (
    SELECT *, sum(CASE WHEN prev_n IS NULL OR state_code IS DISTINCT FROM prev_state THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_unique_id ORDER BY n) AS run_number
    FROM d
),
runs AS (
    SELECT customer_unique_id, CAST(run_number AS INTEGER) AS run_number, any_value(state_code) AS state_code,
           min(order_date) FILTER (WHERE n = (SELECT min(n) FROM g g2
               WHERE g2.customer_unique_id = g.customer_unique_id AND g2.run_number = g.run_number))
               AS valid_from,
           count(*) AS orders
    FROM g GROUP BY customer_unique_id, run_number
)
SELECT r.customer_unique_id, r.run_number, r.state_code, r.valid_from, nx.valid_from AS valid_to, r.orders,
       nx.valid_from IS NULL AS is_current
FROM runs r LEFT JOIN runs nx
  ON nx.customer_unique_id = r.customer_unique_id AND nx.run_number = r.run_number + 1
""")

CUSTOMER_ORDER_GAPS_SQL = with_staging("""
d AS (
    SELECT customer_id, order_date, order_number FROM history
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT CAST(b.order_date - a.order_date AS INTEGER) AS gap_days, count(*) AS pairs
FROM d a JOIN d b ON a.customer_id = b.customer_id AND b.order_number = a.order_number + 1
GROUP BY 1
""")


def _cohort_by_state_sql() -> str:
    from retentio.operators.retention import _COHORT_CTES

    return with_staging(_COHORT_CTES + ",\n" + _CLV_CTES.strip() + """
SELECT h.state, d.cohort_month, d.months_since_first_purchase,
       count(DISTINCT d.customer_id) AS active_customers
FROM dated d LEFT JOIN home h ON d.customer_id = h.customer_unique_id
WHERE d.months_since_first_purchase >= 0
GROUP BY 1, 2, 3
""")


COHORT_RETENTION_BY_STATE_SQL = _cohort_by_state_sql()

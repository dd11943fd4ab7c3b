"""Model queries: every row scored, held-out quality where the tables carry a signal."""

from __future__ import annotations

from pyspark.sql import functions as F

from retentio.plans import jobs


def test_review_score_model_beats_a_constant(spark, sf001):
    r = jobs.review_score_model(spark, sf001)
    assert r.where(F.col("predicted_score").isNull()).count() == 0
    held = r.where("held_out")
    train_mean = r.where("NOT held_out").agg(F.avg("review_score")).first()[0]
    rmse = held.agg(F.sqrt(F.avg((F.col("review_score") - F.col("predicted_score")) ** 2))).first()[0]
    base = held.agg(F.sqrt(F.avg((F.col("review_score") - F.lit(train_mean)) ** 2))).first()[0]
    assert rmse < base


def test_segments_cover_every_known_person(spark, sf001):
    seg = jobs.customer_segments_kmeans(spark, sf001)
    clv = jobs.customer_lifetime_value(spark, sf001).where(
        F.col("customer_unique_id").isNotNull() & F.col("last_order_date").isNotNull()
    )
    assert seg.count() == clv.count() == seg.select("customer_unique_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} == set(range(5))


def test_repeat_buyer_scores(spark, sf001):
    b = jobs.repeat_buyer_model(spark, sf001)
    assert b.where((F.col("repeat_probability") < 0) | (F.col("repeat_probability") > 1)).count() == 0
    assert b.count() == b.select("customer_unique_id").distinct().count()
    assert b.where(F.col("label").isNotNull()).count() > 0


def test_delivery_delay_scores_every_kept_order(spark, sf001):
    d = jobs.delivery_delay_model(spark, sf001)
    assert d.count() == jobs.clean_orders(spark, sf001).count()
    assert d.where(F.col("predicted_days").isNull()).count() == 0


def test_text_classifier_scores_every_comment(spark, sf001):
    s = jobs.review_text_sentiment(spark, sf001)
    assert s.where((F.col("low_probability") < 0) | (F.col("low_probability") > 1)).count() == 0
    assert s.where(F.col("text") == "").count() == 0
    assert s.where(F.col("label").isNull() & (F.col("review_score") != 3)).count() == 0

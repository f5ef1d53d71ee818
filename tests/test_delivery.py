"""Tests for the delivery time model on held-out orders."""

import numpy as np
from pyspark.sql import functions as F

from stallwise import Marketplace, Warehouse
from stallwise.operators import delivery
from stallwise.plans.insights import delivery_time_model
from stallwise.schemas import DELIVERED, PURCHASED_AT
from tests.comparing import assert_rows


def test_model_beats_median_baseline_with_90_percent_coverage(
    spark, supplied_dir, tmp_path
):
    result = delivery_time_model(spark, supplied_dir, str(tmp_path))
    features = delivery.build_delivery_features(
        Marketplace.from_folder(spark, supplied_dir)
    )
    median = features.where("is_known").agg(F.median("actual_days")).first()[0]
    holdout = (
        result.where("is_held_out AND actual_days IS NOT NULL").toArrow().to_pandas()
    )
    actual = holdout["actual_days"]
    assert 0.85 <= (actual <= holdout["promised_days"]).mean() <= 0.95
    mae = (actual - holdout["predicted_days"]).abs().mean()
    assert mae <= 0.98 * (actual - median).abs().mean()

    model = Warehouse(spark, str(tmp_path)).read("delivery_time_model")
    assert_rows(
        delivery.predict_delivery_times(model, features).select(result.columns), result
    )


def test_model_scores_every_order_without_holdout_leakage(
    spark, awkward, awkward_dir, tmp_path
):
    result = (
        delivery_time_model(spark, awkward_dir, str(tmp_path)).toArrow().to_pandas()
    )
    assert len(result) == awkward.orders.where(F.isnotnull(PURCHASED_AT)).count()
    assert np.isfinite(result["promised_days"]).all()
    assert (result["promised_days"] >= result["predicted_days"]).all()

    is_before_holdout = F.col(PURCHASED_AT) < F.lit(delivery.HOLDOUT_START).cast(
        "timestamp_ntz"
    )
    masked_orders = awkward.orders.withColumn(
        DELIVERED, F.when(is_before_holdout, F.col(DELIVERED))
    )
    features = delivery.build_delivery_features(
        awkward.replace(market_orders=masked_orders)
    )
    stored_model = Warehouse(spark, str(tmp_path)).read("delivery_time_model")
    assert_rows(delivery.fit_delivery_times(features), stored_model)

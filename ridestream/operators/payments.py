"""Reconcile payments with the trips they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.text import clean_label
from ridestream.operators.trips import finite_positive

#: Differences between fare and payments up to this much are rounding.
TOLERANCE = 0.005


def payment_trip_reconciliation(payments: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per trip that was paid for or completed: fare, sum of its payments, and a verdict.

    The first that applies: ``unknown_trip`` (no lifecycle events),
    ``not_completed``, ``no_fare``, ``unpaid``, ``other_currency``,
    ``underpaid``, ``overpaid``, else ``settled``. Refunds are negative
    payments; amounts that are no finite number count 0. Payments without a
    trip id form one unknown trip. Payments are summed per trip before the
    join, so a trip id with very many payments joins as one row.
    """
    amount, currency = F.col("amount"), clean_label(F.col("currency"))
    counted = F.when(F.isnan(amount) | (F.abs(amount) == float("inf")), 0.0).otherwise(F.coalesce(amount, F.lit(0.0)))
    paid = payments.dropDuplicates(["payment_id"]).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.round(F.sum(counted), 2).alias("paid"),
        F.min(currency).alias("_least_currency"),
        F.max(currency).alias("_greatest_currency"),
    )
    completed = F.coalesce(F.col("final_state") == "COMPLETED", F.lit(False))
    fare = F.when(completed & finite_positive(F.col("final_price")), F.col("final_price"))
    joined = (
        paid.join(summary.select("trip_id", "final_state", "currency", "final_price"), "trip_id", "full_outer")
        .where(F.col("payments").isNotNull() | completed)
        .withColumns({"fare": fare, "payments": F.coalesce("payments", F.lit(0)).cast("bigint"), "paid": F.coalesce("paid", F.lit(0.0))})
    )
    verdict = (
        F.when(F.col("final_state").isNull(), "unknown_trip")
        .when(~completed, "not_completed")
        .when(F.col("fare").isNull(), "no_fare")
        .when(F.col("payments") == 0, "unpaid")
        .when((F.col("_least_currency") != F.col("currency")) | (F.col("_greatest_currency") != F.col("currency")), "other_currency")
        .when(F.col("fare") - F.col("paid") > TOLERANCE, "underpaid")
        .when(F.col("paid") - F.col("fare") > TOLERANCE, "overpaid")
        .otherwise("settled")
    )
    return joined.select("trip_id", "final_state", "currency", "fare", "payments", "paid", verdict.alias("verdict"))

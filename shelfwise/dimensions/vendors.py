"""Vendor delivery performance, based on the latest state of each purchase order line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shelfwise.functions.text import parse_as

_DATE_COLUMNS = ("po_order_date", "po_must_arrive_date", "po_received_date")


def delivery_scorecard(lines: DataFrame) -> DataFrame:
    """Compute total, cancelled and received line counts, on-time rate and lead time per vendor.

    A line's state is the maximum value of each attribute in its latest batch. On-time rate and
    lead time only include received lines with all three dates (``timed_count``). Lead times are
    whole days, so the exact 95th percentile is computed from a histogram for vendors of any size.
    """
    ordered, due, received = (
        parse_as(F.col(name), DateType()) for name in _DATE_COLUMNS
    )
    latest_values = (
        F.max(F.struct("file_id", name))[name].alias(name)
        for name in ("po_vendor_num", "po_status", *_DATE_COLUMNS)
    )
    is_received = F.col("po_status") == "RECEIVED"
    histogram = (
        lines.groupBy("po_dim_key")
        .agg(*latest_values)
        .withColumn(
            "lead",
            F.when(is_received & due.isNotNull(), F.date_diff(received, ordered)),
        )
        .groupBy("po_vendor_num", "lead")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("po_status") == "CANCELLED").alias("cancelled_count"),
            F.count_if(is_received).alias("received_count"),
            F.count("lead").alias("timed_count"),
            F.count_if(F.isnotnull("lead") & (received <= due)).alias("on_time"),
        )
    )
    window = Window.partitionBy("po_vendor_num")
    timed_sum = F.sum("timed_count")
    reaches_p95 = (
        timed_sum.over(window.orderBy("lead")) * 100 >= timed_sum.over(window) * 95
    )
    count_cols = ("line_count", "cancelled_count", "received_count", "timed_count")
    return (
        histogram.withColumn("reaches_p95", reaches_p95)
        .groupBy("po_vendor_num")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.try_divide(F.sum("on_time"), timed_sum).alias("on_time_rate"),
            F.try_divide(F.sum(F.expr("lead * timed_count")), timed_sum).alias(
                "mean_lead_days"
            ),
            F.min(F.when(F.col("reaches_p95"), F.col("lead"))).alias("lead_days_p95"),
        )
    )

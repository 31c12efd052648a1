"""Column profiling and type inference for text feeds, independent of their declared types."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from shelfwise.feeds.layouts import LayoutColumn, Layouts, column_names
from shelfwise.functions.text import parse_unbounded_double, parse_as


def profile_feeds(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Compute each feed column's inferred type and non-null, negative, positive and zero fractions.

    The type is the first of ``bigint``, ``double`` and ``boolean`` that fits all non-null values,
    falling back to ``string``. All candidate types are evaluated in a single pass.
    """
    value = F.col("value")
    number = F.col("number")
    flag = F.col("flag")
    counts = (
        _explode_fields(records)
        .withColumn("number", parse_unbounded_double(value))
        .withColumn("flag", F.when(number.isNull(), parse_as(value, BooleanType())))
        .groupBy("feed", "position")
        .agg(
            F.count("*").alias("rows"),
            F.count(value).alias("values"),
            F.count(number).alias("numbers"),
            F.count(F.when(number.isNotNull(), parse_as(value, LongType()))).alias(
                "integers"
            ),
            F.count(flag).alias("flags"),
            F.count_if(number < 0).alias("negatives"),
            F.count_if(number > 0).alias("positives"),
            F.count_if((number == 0) | ~flag).alias("zeros"),
        )
    )
    non_nulls, rows = F.col("values"), F.col("rows")
    data_type = (
        F.when(non_nulls == 0, "string")
        .when(F.col("integers") == non_nulls, "bigint")
        .when(F.col("numbers") == non_nulls, "double")
        .when(F.col("flags") == non_nulls, "boolean")
        .otherwise("string")
    )
    is_numeric = data_type.isin("bigint", "double")
    return _with_column_names(counts, layouts).select(
        "feed",
        "column_name",
        data_type.alias("data_type"),
        (non_nulls / rows).alias("non_null_frac"),
        F.when(is_numeric, F.col("negatives") / rows).alias("negative_frac"),
        F.when(is_numeric, F.col("positives") / rows).alias("positive_frac"),
        F.when(data_type != "string", F.col("zeros") / rows)
        .otherwise(0.0)
        .alias("zero_frac"),
    )


def inferred_layouts(records: DataFrame, layouts: Layouts) -> Layouts:
    """Return the layouts with declared types replaced by types inferred from the data."""
    profile = profile_feeds(records, layouts).select("feed", "column_name", "data_type")
    types = {(feed, name): data_type for feed, name, data_type in profile.collect()}
    return {
        feed: [
            LayoutColumn(name, types.get((feed, name), "string")) for name, _ in columns
        ]
        for feed, columns in layouts.items()
    }


def fill_drift(records: DataFrame, layouts: Layouts, tolerance: Fraction) -> DataFrame:
    """Compare each file's column fill rates with those of the feed's other files combined.

    A column is flagged as ``drifted`` if the non-null fractions differ by more than ``tolerance``.
    """
    column_key = ["feed", "position"]
    file_counts = (
        _explode_fields(records)
        .groupBy(*column_key, "file_name")
        .agg(F.count("*").alias("row_count"), F.count("value").alias("filled"))
    )
    feed_totals = file_counts.groupBy(*column_key).agg(
        F.sum("row_count").alias("feed_rows"), F.sum("filled").alias("feed_filled")
    )
    rows = F.col("row_count")
    non_nulls = F.col("filled")
    other_rows = F.col("feed_rows") - rows
    other_non_nulls = F.col("feed_filled") - non_nulls
    # Cross-multiply as decimals: exact at the tolerance, with no overflow for trillions of rows.
    decimal_type = "decimal(18,0)"
    abs_diff = F.abs(
        non_nulls.cast(decimal_type) * other_rows
        - other_non_nulls.cast(decimal_type) * rows
    )
    drifted = (
        abs_diff * tolerance.denominator
        > rows.cast(decimal_type) * other_rows * tolerance.numerator
    )
    # The totals are safe to broadcast: they have one row per declared column.
    return _with_column_names(
        file_counts.join(F.broadcast(feed_totals), column_key), layouts
    ).select(
        "feed",
        "file_name",
        "column_name",
        rows,
        (non_nulls / rows).alias("non_null_frac"),
        F.try_divide(other_non_nulls, other_rows).alias("others_frac"),
        drifted.alias("drifted"),
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    return records.select(
        "feed", "file_name", F.posexplode("field_values").alias("position", "value")
    )


def _with_column_names(counts: DataFrame, layouts: Layouts) -> DataFrame:
    names_df = column_names(counts.sparkSession, layouts)
    return counts.join(F.broadcast(names_df), ["feed", "position"])

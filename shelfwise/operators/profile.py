"""Column profiling for typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from shelfwise.functions.names import quoted
from shelfwise.operators.combine import union_all

# Each column needs up to three aggregates, and Spark disables whole-stage codegen above 100 fields.
_COLUMNS_PER_SCAN = 24


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and non-null, negative, positive and zero fractions.

    Fractions are relative to the total row count and are null for an empty table. Only numeric
    values are negative or positive; ``false`` counts as zero, but the string ``'0'`` does not. Wide
    tables are scanned in parallel column batches, so columnar formats still read each value once.
    """
    fields = df.schema.fields
    counts = union_all(
        _count_values(df, fields[start : start + _COLUMNS_PER_SCAN])
        for start in range(0, len(fields), _COLUMNS_PER_SCAN)
    )
    stats = ("non_null", "negative", "positive", "zero")
    fractions = (
        F.try_divide(f"counts.{stat}", "total").alias(f"{stat}_frac") for stat in stats
    )
    return counts.select("column_name", "data_type", *fractions)


def _count_values(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    totals = df.agg(
        F.count("*").alias("total"),
        F.lit([field.name for field in fields]).alias("column_name"),
        F.lit([field.dataType.simpleString() for field in fields]).alias("data_type"),
        F.expr(f"array({', '.join(map(_build_counts_sql, fields))})").alias("counts"),
    )
    return totals.select(
        "total", F.inline(F.arrays_zip("column_name", "data_type", "counts"))
    )


def _build_counts_sql(field: StructField) -> str:
    name = quoted(field.name)
    negative = positive = "bigint(NULL)"
    zero = "0L"
    if isinstance(field.dataType, NumericType):
        negative, positive = (f"count(if({name} {op} 0, 1, NULL))" for op in "<>")
        zero = f"count({name}) - {negative} - {positive}"
    elif isinstance(field.dataType, BooleanType):
        zero = f"count_if(NOT {name})"
    return (
        f"struct(count({name}) AS non_null, {negative} AS negative, "
        f"{positive} AS positive, {zero} AS zero)"
    )


def find_frequent_values(df: DataFrame, min_support: float = 0.015) -> DataFrame:
    """Estimate counts for string values that occur in about ``min_support`` of the rows or more.

    A single scan builds a fixed-size frequent-items sketch per column, so no values are shuffled.
    The estimation error is less than ``min_support / 20`` times the row count.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        raise ValueError("the table has no text columns")
    k = int(1 / min_support) + 2
    sketches = ", ".join(
        f"approx_top_k({quoted(name)}, {k}, {k * 60})" for name in string_cols
    )
    top_k_df = df.selectExpr("count(*) AS table_rows", f"array({sketches}) AS found")
    return (
        top_k_df.select("table_rows", F.posexplode("found").alias("position", "found"))
        .select(
            "table_rows",
            "position",
            F.inline("found").alias("column_value", "row_estimate"),
        )
        .filter(F.col("column_value").isNotNull())
        .filter(F.col("row_estimate") >= min_support * F.col("table_rows"))
        .select(
            F.get(F.lit(string_cols), "position").alias("column_name"),
            "column_value",
            "row_estimate",
            "table_rows",
        )
    )

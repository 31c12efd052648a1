"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.names import quoted
from shelfwise.operators.combine import null_safe_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BROADCAST_ROWS = 50_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, "[\t\n\v\f\r]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Otherwise the optimizer may inline the column into a lambda and re-evaluate it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of ``n`` words, in order, as space-separated strings."""

    def build_ngrams(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items) - n)
        ngrams = F.transform(
            starts,
            lambda start: F.concat_ws(" ", *(items[start + i] for i in range(n))),
        )
        return F.when(F.size(items) >= n, ngrams).otherwise(
            F.array().cast("array<string>")
        )

    return let(words, build_ngrams)


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def nest_input_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(
        F.struct(*map(column, rows.columns)).alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def restore_input_columns(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Undo ``nest_input_columns``, keeping the working columns named in ``output_cols``."""
    replaced = {name.lower() for name in output_cols}
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *output_cols
    )


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, key: str, lookup_count: int
) -> DataFrame:
    """Left-join a narrow lookup table with a known row count, using null-safe key equality.

    Small tables are broadcast. For larger ones, adaptive query execution handles skewed keys.
    """
    lookup_df = (
        F.broadcast(lookup_df) if lookup_count <= _MAX_BROADCAST_ROWS else lookup_df
    )
    return null_safe_join(rows, lookup_df, [key], "left")

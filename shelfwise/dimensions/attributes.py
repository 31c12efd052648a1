"""Surrogate keys for the values of string attributes.

New values get consecutive keys above the attribute's current maximum, in code point order.
Strings are matched exactly. Keys never change, so reloading the same rows is idempotent.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.names import quoted
from shelfwise.operators.combine import union_all
from shelfwise.operators.numbering import add_row_numbers
from shelfwise.plans.concurrent import run_concurrently
from shelfwise.sources.catalog import Table
from shelfwise.sources.scratch import Scratch

# Sentinel key for a missing or unknown value. Assigned keys start at the next integer.
UNKNOWN_KEY = 30000

# Maximum combined size, in bytes, of the attribute members to broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024
_MEMBER_OVERHEAD_BYTES = 96


class AttributeStats(NamedTuple):
    """An attribute's maximum key and the estimated in-memory size of its members, in bytes."""

    highest_key: int = UNKNOWN_KEY
    weight: int = 0


class AttributeKeys:
    """Surrogate key mappings, stored in one ORC table partitioned by attribute.

    A single scan and write cover all attributes, so the number of Spark jobs does not grow
    with the number of attributes. Concurrent writers are not supported.
    """

    def __init__(self, table: Table):
        self.table = table.create_if_absent(
            "attribute_value string, avp_key bigint, run_no int, attribute_name string",
            partition_by=["attribute_name"],
            file_format="orc",
        )

    def read(self, attributes: Sequence[str] | None = None) -> DataFrame:
        members_df = self.table.read().select(
            "attribute_name", "attribute_value", "avp_key", "run_no"
        )
        if attributes is None:
            return members_df
        return members_df.filter(F.col("attribute_name").isin(list(attributes)))

    def members(self, attribute: str) -> DataFrame:
        """Return one attribute as a dimension with ``member_value`` and ``member_key`` columns."""
        return self.read([attribute]).selectExpr(
            "attribute_value AS member_value", "avp_key AS member_key"
        )

    def extents(self, attributes: Sequence[str]) -> dict[str, AttributeStats]:
        """Compute statistics for the given attributes in one pass over their members."""
        return dict.fromkeys(attributes, AttributeStats()) | _collect_attribute_stats(
            self.read(attributes)
        )

    def extend(
        self,
        df: DataFrame,
        attributes: Sequence[str],
        run_no: int,
        batch_column: str | None = None,
    ) -> dict[str, AttributeStats]:
        """Assign keys to new values, tag them with ``run_no`` and return the updated statistics.

        If ``batch_column`` is given, keys are assigned as if the batches were loaded sequentially.
        """
        extents = self.extents(attributes)
        values_df = df.select(
            *attributes,
            (F.col(batch_column) if batch_column else F.lit(0)).alias("_batch"),
        )
        new_values_df = (
            values_df.unpivot(
                ["_batch"], list(attributes), "attribute_name", "attribute_value"
            )
            .dropna()
            .groupBy("attribute_name", "attribute_value")
            .agg(F.min("_batch").alias("_batch"))
            .join(self.read(attributes), ["attribute_name", "attribute_value"], "anti")
        )
        highest_keys = F.map_from_arrays(
            F.lit(list(extents)),
            F.lit([stats.highest_key for stats in extents.values()]),
        )
        surrogate_key = highest_keys[F.col("attribute_name")] + F.col("position")
        with Scratch(self.table.spark) as scratch:
            numbered_df, new_count = add_row_numbers(
                new_values_df,
                "attribute_name",
                ["_batch", "attribute_value"],
                "position",
                scratch,
            )
            if new_count:
                members_df = numbered_df.withColumns(
                    {"avp_key": surrogate_key, "run_no": F.lit(run_no)}
                )
                added_stats, _ = run_concurrently(
                    df.sparkSession,
                    lambda: _collect_attribute_stats(members_df),
                    lambda: self.table.append(members_df),
                )
                for name, (highest_key, size_bytes) in added_stats.items():
                    extents[name] = AttributeStats(
                        highest_key, extents[name].weight + size_bytes
                    )
        return extents

    def attach(
        self,
        df: DataFrame,
        key_columns: Mapping[str, str],
        id_columns: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
        extents: Mapping[str, AttributeStats] | None = None,
    ) -> DataFrame:
        """Return ``id_columns`` and each attribute's surrogate key, or null if unmatched.

        ``id_columns`` must uniquely identify a row. ``key_columns`` maps attributes to their key
        column names. To avoid shuffling whole rows once per attribute, values are unpivoted,
        looked up together and pivoted back. Low-cardinality attributes such as flags and codes
        would skew the join, so they are broadcast. Their sizes come from ``extents``, which must
        be current, or are computed if it is omitted. Only non-null values of the remaining
        attributes go through a shuffle join.
        """
        attributes = list(key_columns)
        broadcast_attrs = _select_smallest_attributes(
            attributes, extents or self.extents(attributes), broadcast_bytes
        )
        shuffle_attrs = [name for name in attributes if name not in broadcast_attrs]

        def lookup_keys(
            names: list[str], slot_offset: int, members_df: DataFrame
        ) -> DataFrame:
            unpivoted_df = df.select(
                *id_columns,
                F.posexplode(F.array(*names)).alias("slot", "attribute_value"),
            )
            return (
                unpivoted_df.filter(F.isnotnull("attribute_value"))
                .withColumn("attribute_name", F.get(F.lit(names), "slot"))
                .join(members_df, ["attribute_name", "attribute_value"], "left")
                .select(
                    *id_columns, (F.col("slot") + slot_offset).alias("slot"), "avp_key"
                )
            )

        # Include every row's id so that rows with only null attributes are not dropped.
        dfs = [df.select(*id_columns)]
        if broadcast_attrs:
            dfs.append(
                lookup_keys(broadcast_attrs, 0, F.broadcast(self.read(broadcast_attrs)))
            )
        if shuffle_attrs:
            dfs.append(
                lookup_keys(
                    shuffle_attrs, len(broadcast_attrs), self.read(shuffle_attrs)
                )
            )
        slots = {
            name: slot for slot, name in enumerate(broadcast_attrs + shuffle_attrs)
        }
        key_exprs = [
            F.expr(f"max(if(slot = {slots[name]}, avp_key, NULL)) AS {quoted(column)}")
            for name, column in key_columns.items()
        ]
        return union_all(dfs).groupBy(*id_columns).agg(*key_exprs)

    def audit(self) -> DataFrame:
        """Return the member count, maximum key and key integrity violations per attribute.

        A valid table has no duplicate values, duplicate keys or gaps in a key sequence.
        Concurrent loads can cause these violations.
        """
        member_count = F.count("*")
        key_count = F.count_distinct("avp_key")
        return (
            self.read()
            .groupBy("attribute_name")
            .agg(
                member_count.alias("member_count"),
                F.max("avp_key").alias("highest_key"),
                (member_count - F.count_distinct("attribute_value")).alias(
                    "repeated_values"
                ),
                (member_count - key_count).alias("repeated_keys"),
                (F.max("avp_key") - UNKNOWN_KEY - key_count).alias("skipped_keys"),
            )
        )


def _collect_attribute_stats(members_df: DataFrame) -> dict[str, AttributeStats]:
    size_bytes = F.sum(F.octet_length("attribute_value") + _MEMBER_OVERHEAD_BYTES)
    stats_df = members_df.groupBy("attribute_name").agg(F.max("avp_key"), size_bytes)
    return {name: AttributeStats(*stats) for name, *stats in stats_df.collect()}


def _select_smallest_attributes(
    attributes: Sequence[str], extents: Mapping[str, AttributeStats], budget_bytes: int
) -> list[str]:
    """Return the smallest attributes whose combined size fits within ``budget_bytes``."""
    selected = []
    for name in sorted(attributes, key=lambda name: extents[name].weight):
        budget_bytes -= extents[name].weight
        if budget_bytes >= 0:
            selected.append(name)
    return selected

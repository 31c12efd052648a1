"""Normalize chat records with different layouts into canonical turns.

Each record is JSON. Its nested field paths, such as ``messages[].role``, are hashed into a schema
fingerprint, which selects the ``Layout`` that maps its fields to roles and texts. Supporting
another dataset only requires declaring a layout.
"""

import hashlib
import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrays import limit_batch_sizes
from shelfwise.llm.columns import (
    column,
    let,
    restore_input_columns,
    nest_input_columns,
    text_or_empty,
)

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn whose text is the non-empty values at ``paths``, joined by blank lines.

    The turn is omitted if all values are null or missing.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = [_extract_text(record, path) for path in self.paths]
        text = F.concat_ws("\n\n", *(F.when(value != "", value) for value in texts))
        turn = F.struct(F.lit(self.role).alias("role"), text.alias("text"))
        return F.when(F.coalesce(*texts).isNotNull(), F.array(turn))


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at ``path`` to a turn, coalescing the ``texts`` paths."""

    path: str
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(f"{self.path}[].{subpath}" for subpath in (self.role, *self.texts))

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = raw_role = _extract_text(message, self.role)
            for source_role, canonical_role in self.role_names.items():
                role = F.when(raw_role == source_role, canonical_role).otherwise(role)
            text = F.coalesce(
                *(_extract_text(message, path) for path in self.texts), F.lit("")
            )
            return F.struct(
                F.coalesce(role, F.lit("")).alias("role"), text.alias("text")
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record schema with turns in ``parts`` order. Paths not in ``optional`` are required."""

    name: str
    parts: tuple[Turn | Messages, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> list[str]:
        """Return a fingerprint for every combination of optional paths."""
        return [
            _fingerprint(self.paths - set(omitted_paths))
            for count in range(len(self.optional) + 1)
            for omitted_paths in itertools.combinations(self.optional, count)
        ]

    def turns(self, record: Column) -> Column:
        empty_turns = F.array().cast(TURNS_TYPE)
        return F.concat(
            *(F.coalesce(part.turns(record), empty_turns) for part in self.parts)
        )


def _build_single_turn_layout(
    name: str, prompt: str, response: str, *context: str
) -> Layout:
    """Build a prompt/response layout with an optional system prompt and optional context fields."""
    parts = (
        _SYSTEM_TURN,
        Turn("user", (prompt, *context)),
        Turn("assistant", (response,)),
    )
    return Layout(name, parts, ("system", *context))


_SYSTEM_TURN = Turn("system", ("system",))

# Common layouts of public instruction and chat datasets.
LAYOUTS = (
    _build_single_turn_layout("prompt_completion", "prompt", "completion"),
    _build_single_turn_layout("prompt_response", "prompt", "response"),
    _build_single_turn_layout("question_answer", "question", "answer", "context"),
    _build_single_turn_layout("instruction_output", "instruction", "output", "input"),
    _build_single_turn_layout(
        "instruction_response", "instruction", "response", "context"
    ),
    Layout(
        "messages",
        (_SYSTEM_TURN, Messages("messages", "role", ("content[].text", "content"))),
        ("system", "messages[].content[].text", "messages[].content"),
    ),
    Layout(
        "from_value",
        (
            _SYSTEM_TURN,
            Messages(
                "conversations",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
        ("system",),
    ),
    Layout(
        "content_parts",
        (Messages("contents", "role", ("parts[].text",), {"model": "assistant"}),),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, record: str = "record"
) -> DataFrame:
    """Add ``field_paths``, ``fingerprint``, the matching ``layout`` name, and ``turns``.

    The fingerprint only includes paths declared by some layout, so ids and other metadata do not
    affect it. Null, invalid JSON and unmatched records are retained with null layout and turns;
    group these rows by ``field_paths`` to find missing layouts. A null role or text in a message
    list becomes an empty string.

    If a record matches a layout but Spark cannot parse it (duplicate key or larger than 128 MiB),
    the job fails instead of silently dropping its turns.
    """
    layout_names = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{layout.name} and {layout_names[fingerprint]} fit the same records"
                )

    @F.arrow_udf("array<string>")
    def paths_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(field_paths, texts.to_pylist()), pa.list_(pa.string()))

    def extract_turns(parsed: Column) -> Column:
        cases = [
            F.when(F.col("layout") == spec.name, spec.turns(parsed)) for spec in layouts
        ]
        error_message = F.format_string(
            "a %s record of %d bytes cannot be parsed",
            "layout",
            F.octet_length("record"),
        )
        parse_error = F.when(F.col("layout").isNotNull(), F.raise_error(error_message))
        return F.when(parsed.isNotNull(), F.coalesce(*cases)).otherwise(parse_error)

    known_paths = F.lit(sorted({path for layout in layouts for path in layout.paths}))
    matched_paths = F.array_intersect(known_paths, "field_paths")
    layout_lookup = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(layout_names.items()))
    )
    limit_batch_sizes(records.sparkSession)
    nested_df = (
        nest_input_columns(
            records, record=column(record), field_paths=paths_udf(column(record))
        )
        .withColumn("fingerprint", F.md5(F.array_join(matched_paths, "\n")))
        .withColumn("layout", F.try_element_at(layout_lookup, F.col("fingerprint")))
        .withColumn("turns", let(F.try_parse_json("record"), extract_turns))
    )
    return restore_input_columns(
        nested_df, "field_paths", "fingerprint", "layout", "turns"
    )


def aggregate_turns(
    df: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int | None = None,
    bytes_per_piece: int | None = None,
) -> DataFrame:
    """Aggregate turn rows into one row per conversation with a sorted ``turns`` array.

    Null turn numbers sort last, ties are broken by role and then text, and duplicates are kept. A
    null role or text is treated as empty. Rows with a null conversation id form one conversation.

    Each conversation must fit in a single row. For unbounded conversations, ``turns_per_part``
    buckets turn numbers into ranges of that size and returns one row per bucket, indexed by
    ``part``. Since turn numbers can be null or duplicated and texts can be long,
    ``bytes_per_piece`` splits further at turn boundaries into rows of about that size, ordered by
    ``piece``.
    """
    sort_keys = column(turn).isNull().alias("unnumbered"), column(turn).alias("number")
    message = F.struct(
        text_or_empty(role).alias("role"), text_or_empty(text).alias("text")
    ).alias("said")
    part_cols = (
        [F.floor(column(turn) / turns_per_part).alias("part")] if turns_per_part else []
    )
    turns_df = df.select(
        column(conversation), *part_cols, F.struct(*sort_keys, message).alias("turns")
    )
    group_keys = [column(name) for name in turns_df.columns[:-1]]
    if bytes_per_piece:
        turn_window = Window.partitionBy(*group_keys).orderBy("turns")
        turn_bytes = F.octet_length(F.to_json("turns.said"))
        offset = F.sum(turn_bytes).over(
            turn_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        turns_df = turns_df.withColumn(
            "piece", F.floor(F.zeroifnull(offset) / bytes_per_piece)
        )
        group_keys.append(column("piece"))
    sorted_turns = F.sort_array(F.collect_list("turns"))
    return turns_df.groupBy(*group_keys).agg(sorted_turns["said"].alias("turns"))


def field_paths(record: str | None) -> list[str] | None:
    """Return the sorted paths of a JSON record's scalar values, or None for invalid JSON."""
    try:
        stack = [("", json.loads(record or ""))]
    except (ValueError, RecursionError):
        return None
    paths = set()
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
        else:
            paths.add(path.removeprefix(".").encode(errors="replace").decode())
    return sorted(paths)


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.md5(
        "\n".join(sorted(paths)).encode(), usedforsecurity=False
    ).hexdigest()


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating the values if the path traverses an array."""
    array_path, separator, subpath = path.partition("[].")
    if not separator:
        return F.try_variant_get(value, f"$.{path}", "string")
    items = F.try_variant_get(value, f"$.{array_path}", "array<variant>")
    return F.array_join(
        F.transform(items, lambda item: _extract_text(item, subpath)), ""
    )

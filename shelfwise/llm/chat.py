r"""Format canonical chat turns as training text with a loss mask, and parse them back.

Each turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
To prevent marker injection, ``<|`` in the text is escaped as ``<\|`` and backslashes are doubled.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import limit_batch_sizes
from shelfwise.llm.chat_layouts import TURNS_TYPE
from shelfwise.llm.columns import column, restore_input_columns, nest_input_columns

START, END = "<|im_start|>", "<|im_end|>\n"

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_chats(
    chats: DataFrame, turns: str = "turns", trained_role: str = "assistant"
) -> DataFrame:
    """Add the ``formatted`` text and its ``loss_spans``.

    The spans cover exactly the text of each ``trained_role`` turn, as zero-based code point offsets
    with inclusive ``start`` and exclusive ``end``. A null turns array produces null in both
    columns, and an empty array produces empty text. A null role or text is treated as empty.
    """

    def format_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        escaped_role = F.replace(_escape(role), F.lit("\n"), F.lit("\\n"))
        return F.struct(
            F.concat(F.lit(START), escaped_role, F.lit("\n")).alias("head"),
            _escape(text).alias("body"),
            (role == trained_role).alias("is_trained"),
        )

    def get_turn_metadata(part: Column) -> Column:
        head_len = F.length(part["head"])
        body_len = F.length(part["body"])
        return F.array(head_len, body_len, part["is_trained"].cast("int"))

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def loss_spans_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                metadata and _compute_loss_spans(metadata)
                for metadata in batch.to_pylist()
            ],
            _SPANS_TYPE,
        )

    texts = F.transform(
        "parts", lambda part: F.concat(part["head"], part["body"], F.lit(END))
    )
    nested_df = nest_input_columns(
        chats, parts=F.transform(column(turns), format_turn)
    ).withColumns(
        {
            "formatted": F.array_join(texts, ""),
            "loss_spans": loss_spans_udf(F.transform("parts", get_turn_metadata)),
        }
    )
    return restore_input_columns(nested_df, "formatted", "loss_spans")


def parse_formatted_chats(chats: DataFrame) -> DataFrame:
    """Add the original ``turns`` and ``loss_text``, using only ``formatted`` and ``loss_spans``.

    ``loss_text`` is the concatenated, unescaped text of all loss spans. Null input produces null.
    """

    @F.arrow_udf("string")
    def loss_text_udf(texts: pa.Array, masks: pa.Array) -> pa.Array:
        loss_texts = [
            text and "".join(text[span["start"] : span["end"]] for span in spans or ())
            for text, spans in zip(texts.to_pylist(), masks.to_pylist())
        ]
        return pa.array(loss_texts, pa.string())

    def parse_turn(formatted_turn: Column) -> Column:
        role, text = (_unescape(F.split(formatted_turn, "\n", 2)[i]) for i in (0, 1))
        return F.struct(role.alias("role"), text.alias("text"))

    pattern = F.lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    limit_batch_sizes(chats.sparkSession)
    return chats.withColumns(
        {
            "turns": F.transform(
                F.regexp_extract_all("formatted", pattern), parse_turn
            ).cast(TURNS_TYPE),
            "loss_text": _unescape(loss_text_udf("formatted", "loss_spans")),
        }
    )


def _compute_loss_spans(turn_metadata: list[list[int]]) -> list[tuple[int, int]]:
    spans, offset = [], 0
    for head_len, body_len, is_trained in turn_metadata:
        if is_trained:
            spans.append((offset + head_len, offset + head_len + body_len))
        offset += head_len + body_len + len(END)
    return spans


def _escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def _unescape(text: Column) -> Column:
    """Unescape text, splitting on doubled backslashes so each remaining one starts an escape."""

    def unescape_part(part: Column) -> Column:
        return F.replace(
            F.replace(part, F.lit("\\|"), F.lit("|")), F.lit("\\n"), F.lit("\n")
        )

    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\")

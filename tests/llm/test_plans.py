"""Query plan tests for row-wise operators: one pruned scan, no shuffles or pickled Python UDFs."""

import re

import pytest

from shelfwise.llm import bpe, chat, chat_layouts, licenses, packing, quality
from shelfwise.llm.corpus import multilingual_vocabulary, read_table
from shelfwise.sources.literals import literal_table

REFERENCES_SCHEMA = """
    language string, class_shares array<double>, common_words array<string>,
    word_shares array<double>
"""


def judged(docs):
    references_df = literal_table(
        docs.sparkSession, [("en", [1.0], ["the"], [0.1, 0.9])], REFERENCES_SCHEMA
    )
    return quality.evaluate_quality(
        docs, quality.ReferenceDistributions(references_df, 1, (1.0,))
    ).filter("kept")


def formatted(docs):
    return chat.format_chats(chat_layouts.normalize_turns(docs, record="text"))


@pytest.mark.parametrize(
    ("operator", "result"),
    [
        (lambda docs: bpe.encode(docs, multilingual_vocabulary()), "token_ids"),
        (lambda docs: packing.pack_texts(docs, multilingual_vocabulary()), "input_ids"),
        (licenses.scan_licenses, "licenses"),
        (judged, "n_words"),
        (formatted, "formatted"),
    ],
)
def test_plan_has_single_column_pruned_scan_and_no_shuffle(
    spark, sample, operator, result
):
    df = operator(read_table(spark, sample, "documents")).select(result)
    plan = df._jdf.queryExecution().executedPlan().toString()
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert "source" not in read_schema and "n_chars" not in read_schema
    assert not re.search(r"\bExchange|BatchEvalPython", plan)

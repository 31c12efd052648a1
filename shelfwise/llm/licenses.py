"""Detect licences by comparing word bigrams against templates using the Dice coefficient.

A licence may be a whole file, a header, or a few words in prose, so every run of lines or sentences
is compared, as are word windows. Two sets can only reach a Dice coefficient of ``t`` if they share
``t / (2 - t)`` of the larger set, which prunes most templates before any passage is compared.
The templates are literals in the query plan, so the scan is one pass with no shuffle or Python UDF.
"""

import json
import tomllib
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import let, text_or_empty, word_ngrams
from shelfwise.llm.passages import (
    can_reach_threshold,
    find_similar_passages,
    drop_overlapping_matches,
)
from shelfwise.sources.literals import literal_table

_GRANT_VERBS = ("available", "distributed", "provided", "published", "released")

# Keyword prefilter: only texts containing one of these are compared, so every template needs one.
LEGAL_WORDS = (
    *("licen", "right", "warrant", "permission", "redistribut", "public domain"),
    *(f"{verb} under" for verb in _GRANT_VERBS),
)

# (pattern, replacement) pairs for lowercase text, covering wording that does not distinguish
# licences. Line and sentence boundaries are preserved as newlines.
NORMALISATION_RULES = (
    (r"([.!?])\s+(?!\d)", "$1\n"),
    (
        r"(?:copyright|©)(?: \(c\)| ©)? \d{4}(?:(?!licen|released|all rights)[^\n.]){0,120}",
        " ",
    ),
    (r"https?://\S+", " "),
    (r"[^\p{L}\p{N}.\n]+", " "),
    (r" ?\n[ \n]*", "\n"),
    (r"licenc", "licens"),
    (rf"\b(?:{'|'.join(_GRANT_VERBS)})(\s)under\b", "licensed$1under"),
    (r"\bunder(\s)the(\s)terms(\s)of\b", "under$1$2$3"),
    (
        r"\bthis(\s)(?:code|content|file|library|package|page|program|project|software)\b",
        "this$1work",
    ),
    (r"(?<=\d)\.0\b", ""),
    (r"(?:\b|(?<=gpl))v(?=\.?\s?\d)|\b(?:a|an|the|version)\b", " "),
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MATCHES_TYPE = "array<struct<license: string, similarity: double>>"


class Template(NamedTuple):
    """Reference text for a licence, matched against runs of whole lines or sentences."""

    license: str
    text: str


class InlineTemplate(Template):
    """A template that is also matched against every window bounded by its first and last bigrams.

    Without both anchors, "this work is licensed under" would match the notice of any licence.
    """


def get_standard_templates() -> list[Template]:
    """Load the bundled notices and full texts of common licences."""
    data, full_texts = (
        tomllib.loads(resources.files(__package__).joinpath(name).read_text("utf-8"))
        for name in ("license_templates.toml", "license_texts.toml")
    )
    templates = [
        Template(*entry) for entry in (*data["texts"].items(), *full_texts.items())
    ]
    for spdx_id, names in data["names"].items():
        templates.append(Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            Template(spdx_id, notice.format(name))
            for notice in data["notices"]
            for name in names
        ]
        templates += [
            Template(
                spdx_id,
                data["creative_commons_opening"].format(name.removesuffix(" License")),
            )
            for name in names
            if name.startswith("Creative Commons")
        ]
    return [InlineTemplate(*template) for template in templates]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add a ``licenses`` array of each detected ``license`` and its top ``similarity``, best first.

    A passage matches its most similar template if the similarity meets ``threshold``. Among mostly
    overlapping passages, the most similar is kept; ties go to the longer, then to the first licence
    by name. Null texts and texts without a licence get an empty array.
    No rows are dropped, and long texts are scanned in full.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and be at most 1")
    templates = get_standard_templates() if templates is None else templates
    prepared_templates = _prepare_templates(docs.sparkSession, templates)
    vocabulary = F.array_distinct(F.flatten(prepared_templates["bigrams"]))

    def detect_licenses(lower_text: Column) -> Column:
        def match_templates(template_array: Column) -> Column:
            document_match = let(
                _extract_legal_bigrams(lower_text),
                lambda grams: _find_best_match(grams, template_array, threshold),
            )
            passage_matches = let(
                _parse_text(lower_text),
                lambda parsed: _match_passages(
                    parsed, template_array, vocabulary, threshold
                ),
            )
            return F.filter(
                F.concat(passage_matches, F.array(document_match)),
                lambda match: match.isNotNull(),
            )

        matches = F.sort_array(let(prepared_templates, match_templates))
        return F.when(
            _has_legal_word(lower_text), let(matches, _deduplicate_by_license)
        )

    matches = let(F.lower(text_or_empty(text)), detect_licenses)
    return docs.withColumn(
        "licenses", F.coalesce(matches, F.array().cast(_MATCHES_TYPE))
    )


def bigrams(lower_text: Column) -> Column:
    """Normalise lowercase text and return its distinct word bigrams."""
    return F.array_distinct(_extract_bigrams(_normalise(lower_text)))


def _normalise(lower_text: Column) -> Column:
    for pattern, replacement in NORMALISATION_RULES:
        lower_text = F.regexp_replace(lower_text, pattern, replacement)
    return lower_text


def _extract_bigrams(normalised: Column) -> Column:
    return word_ngrams(F.regexp_extract_all(normalised, F.lit(_WORD_PATTERN), 0), 2)


def _parse_text(lower_text: Column) -> Column:
    """Return a struct of the ordered ``bigrams`` and an ``is_break`` flag per word boundary."""

    def build_struct(normalised: Column) -> Column:
        separators = F.split(
            F.concat(F.lit("\n"), normalised, F.lit("\n")), _WORD_PATTERN
        )
        is_break = F.transform(separators, lambda separator: separator.contains("\n"))
        return F.struct(
            _extract_bigrams(normalised).alias("bigrams"), is_break.alias("is_break")
        )

    return let(_normalise(lower_text), build_struct)


def _has_legal_word(lower_text: Column) -> Column:
    return F.exists(F.lit(list(LEGAL_WORDS)), lambda word: F.contains(lower_text, word))


def _prepare_templates(spark: SparkSession, templates: Sequence[Template]) -> Column:
    """Build a constant array of templates and their bigrams, normalised like the documents."""
    lower_text = F.lower("text")
    rows = (
        literal_table(spark, templates, "license string, text string")
        .withColumns(
            {
                "bigrams": _extract_bigrams(_normalise(lower_text)),
                "legal": _has_legal_word(lower_text),
            }
        )
        .collect()
    )
    if invalid := sorted(
        {row.license for row in rows if not (row.legal and row.bigrams)}
    ):
        raise ValueError(
            f"templates need two words, and one of {LEGAL_WORDS}: {invalid}"
        )
    entries = [
        {
            "license": row.license,
            "bigrams": list(dict.fromkeys(row.bigrams)),
            "length": len(row.bigrams),
            "closing": (
                row.bigrams[-1] if isinstance(template, InlineTemplate) else None
            ),
        }
        for template, row in zip(templates, rows, strict=True)
    ]
    schema = "array<struct<license: string, bigrams: array<string>, length: int, closing: string>>"
    return F.from_json(F.lit(json.dumps(entries)), schema)


def _extract_legal_bigrams(lower_text: Column) -> Column:
    """Return bigrams of paragraphs with a legal keyword, to catch licences split by other text."""
    paragraphs = F.filter(
        F.split(lower_text, r"\n[^\p{L}\p{N}\n]*+\n"),
        lambda paragraph: _has_legal_word(paragraph),
    )
    return bigrams(F.array_join(paragraphs, "\n\n"))


def _match_passages(
    text: Column, templates: Column, vocabulary: Column, threshold: float
) -> Column:
    """Return the negated similarity and ``license`` of each matching passage in a parsed text."""
    grams = text["bigrams"]
    is_break = text["is_break"]
    positions = F.transform(grams, lambda _, pos: pos)

    def find_matches(template: Column, is_window: Column, breaks: Column) -> Column:
        def is_valid_end(pos: Column) -> Column:
            return F.when(is_window, grams[pos - 2] == template["closing"]).otherwise(
                is_break[pos]
            )

        def to_sortable_match(passage: Column) -> Column:
            return F.struct(
                passage["is_rotated"].alias("is_rotated"),
                (-passage["similarity"]).alias("negated"),
                (passage["start"] - passage["end"]).alias("negated_length"),
                template["license"].alias("license"),
                is_window.alias("is_window"),
                *(passage[name].alias(name) for name in ("start", "end")),
            )

        def find_passages(starts: Column) -> Column:
            return find_similar_passages(
                grams, starts, is_valid_end, template, threshold
            )

        window_starts = F.filter(
            positions, lambda pos: grams[pos] == template["bigrams"][0]
        )
        return F.transform(
            let(F.when(is_window, window_starts).otherwise(breaks), find_passages),
            to_sortable_match,
        )

    def match_all_templates(index: Column) -> Column:
        shared_bigrams = index["shared"]
        breaks = index["breaks"]

        def match_template(template: Column) -> Column:
            has_windows = F.array_contains(shared_bigrams, template["closing"])
            window_modes = F.when(has_windows, F.lit([False, True])).otherwise(
                F.lit([False])
            )
            return F.flatten(
                F.transform(
                    window_modes,
                    lambda is_window: find_matches(template, is_window, breaks),
                )
            )

        candidates = F.filter(
            templates,
            lambda template: can_reach_threshold(
                shared_bigrams, template["bigrams"], threshold
            ),
        )
        return F.flatten(F.transform(candidates, match_template))

    def select_output_fields(match: Column) -> Column:
        return F.struct(*(match[name].alias(name) for name in ("negated", "license")))

    index = F.struct(
        F.array_intersect(vocabulary, grams).alias("shared"),
        F.filter(positions, lambda pos: is_break[pos]).alias("breaks"),
    )
    return F.transform(
        drop_overlapping_matches(let(index, match_all_templates)), select_output_fields
    )


def _find_best_match(
    doc_bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Return the best template's negated similarity and ``license``, or null if none matches."""

    def dice(overlap: Column, template: Column) -> Column:
        return 2 * overlap / (F.size(doc_bigrams) + F.size(template["bigrams"]))

    def passes_size_filter(template: Column) -> Column:
        return (
            dice(F.least(F.size(doc_bigrams), F.size(template["bigrams"])), template)
            >= threshold
        )

    def score_template(template: Column) -> Column:
        similarity = dice(
            F.size(F.array_intersect(doc_bigrams, template["bigrams"])), template
        )
        return F.struct(
            (-similarity).alias("negated"), template["license"].alias("license")
        )

    scored = F.transform(F.filter(templates, passes_size_filter), score_template)
    return F.array_min(F.filter(scored, lambda match: -match["negated"] >= threshold))


def _deduplicate_by_license(found: Column) -> Column:
    def get_first_match(license_id: Column) -> Column:
        best = F.element_at(
            found, F.array_position(found["license"], license_id).cast("int")
        )
        return F.struct(
            license_id.alias("license"), (-best["negated"]).alias("similarity")
        )

    return F.transform(F.array_distinct(found["license"]), get_first_match)

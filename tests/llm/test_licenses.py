"""Tests for license scanning, using synthetic documents and a brute-force Dice baseline."""

import itertools
import random
import textwrap

import pytest

from shelfwise.llm import queries
from shelfwise.llm.__main__ import main
from shelfwise.llm.licenses import Template, scan_licenses, get_standard_templates
from tests.llm.support import (
    make_documents,
    has_python_udf,
    generate_words,
    generate_prose,
    collect_records,
    read_sample_rows,
    with_clashing_columns,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def matches(spark, texts, **scan_options):
    docs = with_clashing_columns(make_documents(spark, texts), "licenses")
    scanned = collect_records(scan_licenses(docs, **scan_options), "doc_id")
    return [
        [(m["license"], m["similarity"]) for m in row["licenses"]] for row in scanned
    ]


def full_text(name):
    return max((t.text for t in get_standard_templates() if t.license == name), key=len)


def test_detects_notices_in_sample_corpus(spark, sample):
    report = queries.license_matches(spark, sample)
    assert not has_python_udf(report)
    docs = sorted(read_sample_rows(sample, "documents"), key=lambda row: row["doc_id"])
    for row, doc in zip(collect_records(report, "doc_id"), docs, strict=True):
        text = doc["text"] or ""
        expected = {NOTICES[line] for line in text.split("\n") if line in NOTICES}
        assert expected <= set(row["all_licenses"].split(","))
        assert (
            row["license"] is None
            or "licens" in text.lower()
            or "rights" in text.lower()
        )


def test_cli_writes_scan_results(spark, tmp_path):
    make_documents(spark, NOTICES).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "license_matches",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "scan"),
        ]
    )
    saved = collect_records(spark.read.parquet(str(tmp_path / "scan")), "doc_id")
    assert [row["license"] for row in saved] == list(NOTICES.values())


def test_every_template_matches_itself(spark):
    templates = get_standard_templates()
    for template, actual in zip(templates, matches(spark, [t.text for t in templates])):
        assert actual == [(template.license, 1.0)]


def test_detects_licenses_in_files_headers_lines_and_sentences(spark):
    rng, mit = random.Random(1), full_text("MIT")
    header = textwrap.indent(full_text("BSD-3-Clause"), " * ", lambda line: True)
    cases = {
        None: [],
        "": [],
        "\n\n": [],
        "You need a driving licence, and the right of way is yours.": [],
        "This work is licensed under the Imaginary License.": [],
        f"Copyright (c) 2020 Some One\n\n{textwrap.fill(mit, 50).upper()}": ["MIT"],
        mit.replace("furnished", "given").replace("\n", "\r\n"): ["MIT"],
        f"/*\n{header} */\n\n{generate_prose(rng, 900)}": ["BSD-3-Clause"],
        "It is small. This project is distributed under the GPLv2. Enjoy!": ["GPL-2.0"],
        "# SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1"],
        "© 2019 Some Firm. All rights reserved.\nReleased under the MIT licence": [
            ALL_RIGHTS_RESERVED,
            "MIT",
        ],
        generate_prose(rng, 200_000)
        + "\nLicensed under CC BY-SA 4.0\n" * 3_000: ["CC-BY-SA-4.0"],
    }
    actual = [[name for name, _ in hits] for hits in matches(spark, cases)]
    assert actual == list(cases.values())


def test_detects_adjacent_licenses_and_licenses_embedded_in_legal_prose(spark):
    rng = random.Random(3)
    mit, bsd2, bsd3 = map(full_text, ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    filler = "\n\n".join(f"{generate_prose(rng, 80)} right of way" for _ in range(20))
    cases = {
        f"{mit}\n{bsd3}": ["BSD-3-Clause", "MIT"],
        f"{bsd3}\n{bsd2}\n{mit}".replace("\n\n", "\n"): [
            "BSD-2-Clause",
            "BSD-3-Clause",
            "MIT",
        ],
        f"{filler}\n\n{mit}\n{filler}": ["MIT"],
        f"{filler}\n\n{bsd3}\n{filler}": ["BSD-3-Clause"],
        " ".join(f"{filler} {mit} {filler}".replace(".", " ").split()): ["MIT"],
        f"{filler} and is released under the GPL v3 as is {filler}": ["GPL-3.0"],
        f"{filler} this work is licensed under the Imaginary License as is {filler}": [],
    }
    assert matches(spark, cases) == [
        [(name, 1.0) for name in names] for names in cases.values()
    ]


def test_detects_full_text_of_long_licenses(spark):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    texts = list(map(full_text, names))
    assert min(map(len, texts)) > 6_000
    preamble = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by "
        "the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 "
        'International Public License ("Public License").'
    )
    *single_hits, joined_hits, preamble_hits = matches(
        spark, [*texts, "\n".join(texts), preamble]
    )
    assert single_hits == [[(name, 1.0)] for name in names]
    assert joined_hits == [(name, 1.0) for name in names]
    assert preamble_hits == [("CC-BY-NC-4.0", 1.0)]


def test_license_fragments_do_not_match_other_licenses(spark):
    bsd3 = full_text("BSD-3-Clause").replace(
        "the copyright holder nor", "Some Made Up Firm nor"
    )
    reworded_gpl = (
        "This program is free software; you can redistribute it as it is released under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version."
    )
    split_mit = full_text("MIT").replace(
        "\n\n", f"\n\n{generate_prose(random.Random(4), 300)}\n\n"
    )
    cases = {
        f"{bsd3}\n" * 3: ["BSD-3-Clause"],
        reworded_gpl: ["GPL-2.0"],
        split_mit: ["MIT"],
    }
    assert [[name for name, _ in hits] for hits in matches(spark, cases)] == list(
        cases.values()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_scan_matches_brute_force_over_all_line_spans(spark, threshold):
    rng = random.Random(5)
    words = ["warranty", *generate_words(rng, 60)]
    template_bigrams = set(itertools.pairwise(words))

    def generate_noisy_text():
        noise_rate = rng.random() / 3
        noisy_words = [word if rng.random() > noise_rate else "other" for word in words]
        text = [
            "right",
            *generate_words(rng, rng.randrange(90)),
            *noisy_words,
            *generate_words(rng, 40),
        ]
        return "".join(word + rng.choice("    \n") for word in text)

    def find_best_match(text):
        lines = text.split("\n")
        spans = itertools.combinations(range(len(lines) + 1), 2)
        span_bigrams = (
            set(itertools.pairwise(" ".join(lines[a:b]).split())) for a, b in spans
        )
        dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in span_bigrams
        )
        return [("Made up", dice)] if dice >= threshold else []

    texts = [generate_noisy_text() for _ in range(100)]
    templates = [Template("Made up", " ".join(words))]
    assert matches(spark, texts, templates=templates, threshold=threshold) == list(
        map(find_best_match, texts)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_bounds_do_not_prune_valid_matches(spark, threshold):
    rng = random.Random(2)
    words = ["warranty", *generate_words(rng, 120)]
    templates = [Template(f"first {n:03d}", " ".join(words[:n])) for n in (7, 31, 60)]
    templates.append(Template("twin", templates[1].text))

    def find_best_match(text):
        text_bigrams = set(itertools.pairwise(text.split()))
        template_bigrams = {
            name: set(itertools.pairwise(body.split())) for name, body in templates
        }
        dice = {
            name: 2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams))
            for name, bigrams in template_bigrams.items()
        }
        name = max(dice, key=dice.get)
        return [(name, dice[name])] if dice[name] >= threshold else []

    texts = [" ".join(words[:n]) for n in range(1, 121)]
    assert matches(spark, texts, templates=templates, threshold=threshold) == list(
        map(find_best_match, texts)
    )


def test_accepts_empty_input_and_rejects_unmatchable_template(spark):
    assert matches(spark, []) == []
    with pytest.raises(ValueError, match="Beer"):
        matches(spark, [], templates=[Template("Beer", "buy me a beer")])

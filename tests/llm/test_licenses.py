import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricelake.llm.alignment import banded_alignment
from pricelake.llm.license_templates import TEMPLATES, LicenseTemplate
from pricelake.llm.licenses import GUARANTEED_MATCH_LENGTH, scan_licenses, winnow
from pricelake.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

# License notices in the sample documents, mapped to their license IDs.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def strip_template_braces(template):
    return template.text.replace("{", "").replace("}", "")


def scan(spark, texts, **options):
    documents = with_conflicting_columns(
        make_documents_df(spark, texts), "matches", "licenses"
    )
    return sorted(scan_licenses(documents, **options).collect())


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"Größe 😀 first. {strip_template_braces(template).upper()}\nAfterwards."
        for template in TEMPLATES
    ]
    for template, text, row in zip(TEMPLATES, texts, scan(spark, texts), strict=True):
        (match,) = row.matches
        assert (match.license, match.coverage) == (template.license, 1)
        assert text[match.start : match.stop] == strip_template_braces(
            template
        ).upper().rstrip("./")


def test_edits_reduce_coverage_and_all_occurrences_match(spark):
    rng = random.Random(0)
    words = random_words(rng, 100)
    edited = (
        words[:20]
        + words[25:50]
        + random_words(rng, 8)
        + words[50:70]
        + random_words(rng, 5)
        + words[75:]
    )
    texts = [" ".join(variant) for variant in (edited, words[:60], words * 3)] + [
        "some rights withheld " * 40
    ]
    templates = [
        LicenseTemplate("own", " ".join(words)),
        LicenseTemplate("short", "some rights withheld"),
    ]
    coverages = [
        [m.coverage for m in row.matches]
        for row in scan(spark, texts, templates=templates)
    ]
    assert coverages == [[0.9], [], [1] * 3, [1] * 40]


def test_edge_case_texts_and_near_misses_have_no_matches(spark):
    near_misses = [
        "Released under the XYZ License.",
        "All rights",
        "reserved",
        "All my rights reserved",
    ]
    assert [row.licenses for row in scan(spark, EDGE_CASE_TEXTS + near_misses)] == [
        []
    ] * 14
    assert scan(spark, [None]) == [(0, [], [])] and scan(spark, []) == []
    with pytest.raises(ValueError, match="fewer than"):
        scan(spark, [], templates=[LicenseTemplate("tiny", "too short")])


def test_substring_of_guaranteed_match_length_shares_fingerprint():
    rng = np.random.default_rng(0)
    for _ in range(300):
        prefix, substring, suffix = (
            rng.integers(97, 123, n, np.uint8)
            for n in (30, GUARANTEED_MATCH_LENGTH, 30)
        )
        assert np.isin(
            winnow(substring)[0], winnow(np.concatenate([prefix, substring, suffix]))[0]
        ).any()
    assert len(winnow(rng.integers(97, 123, 9000, np.uint8))[0]) == pytest.approx(
        2000, rel=0.1
    )


@pytest.mark.parametrize("seed", range(50))
def test_banded_alignment_matches_naive_dynamic_programming(seed):
    rng = np.random.default_rng(seed)
    pattern = rng.integers(0, 3, 12)
    text = rng.integers(0, 3, 20)
    min_diagonal, max_diagonal = sorted(rng.integers(-12, 20, 2))
    dp = np.zeros((13, 21), int)
    for i, j in np.ndindex(12, 20):
        if min_diagonal <= j - i <= max_diagonal:
            diagonal_score = dp[i, j] + (3 if pattern[i] == text[j] else -1)
            dp[i + 1, j + 1] = max(
                0, diagonal_score, dp[i, j + 1] - 1, dp[i + 1, j] - 1
            )
    score, positions = banded_alignment(pattern, text, min_diagonal, max_diagonal)
    assert score == dp.max()
    assert (text[positions[positions >= 0]] == pattern[positions >= 0]).all()
    assert (np.diff(positions[positions >= 0]) > 0).all()


def test_report_detects_notices_in_sample_corpus(spark, corpus_dir):
    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = sorted(license_report(spark, corpus_dir).collect())
    assert {name for row in rows for name in row.licenses} == set(NOTICES.values())
    for text, row in zip(texts, rows, strict=True):
        assert {name for notice, name in NOTICES.items() if notice in text} <= set(
            row.licenses
        )
        assert (
            not row.licenses or "licens" in text.lower() or "reserved" in text.lower()
        )

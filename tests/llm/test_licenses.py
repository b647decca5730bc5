import random

import numpy as np
import pyarrow as pa
import pytest

from gapscout.llm.license_templates import COMMON_TEMPLATES
from gapscout.llm.licenses import TemplateIndex, align_banded, scan_licenses, winnow
from gapscout.llm.queries import license_notices
from tests.helpers import collect_column_by_key, collect_records, read_source_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows, random_text

MIT_GRANT = next(
    template.text
    for template in COMMON_TEMPLATES
    if template.text.startswith("Permission is hereby")
)


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(COMMON_TEMPLATES)
    return lambda *texts: index.scan(pa.array(texts), min_coverage=0.7, band=16)


def reference_alignment_score(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, template_word in enumerate(template):
        for column, text_word in enumerate(text):
            gap_score = max(scores[row, column + 1], scores[row + 1, column]) - 1
            scores[row + 1, column + 1] = max(
                0,
                gap_score,
                scores[row, column] + (2 if template_word == text_word else -1),
            )
    return scores.max()


def test_banded_alignment_with_full_width_matches_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(200):
        template, text = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(
            0, 4, rng.integers(0, 20)
        )
        score, pairs = align_banded(template.tolist(), text, -len(template), len(text))
        assert score == reference_alignment_score(template, text)
        assert all(
            template[template_index] == text[text_index]
            for template_index, text_index in pairs
        )
        assert len(pairs) < 2 or (np.diff(pairs, axis=0) > 0).all()


def test_every_window_has_a_fingerprint():
    positions = winnow(np.random.default_rng(0).integers(0, 2**60, 1000), 4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 450


def test_each_template_matches_only_its_own_license(scan):
    results = scan(
        *[f"Some words. {template.text} More words." for template in COMMON_TEMPLATES]
    )
    assert [[(match[0], match[2]) for match in matches] for matches in results] == [
        [(t.license, 1.0)] for t in COMMON_TEMPLATES
    ]


def test_reworded_text_has_partial_coverage(scan):
    words = MIT_GRANT.upper().split()
    ((match,),) = scan(
        "\n * ".join(
            [*words[:20], "an", "inserted", "remark", *words[20:50], *words[58:]]
        )
    )
    assert match[0] == "MIT" and 0.85 < match[2] < 0.95


def test_short_notices_match_with_inserted_terms_phrase(scan):
    notices = [
        t for t in COMMON_TEMPLATES if " under " in t.text and "terms" not in t.text
    ]
    results = scan(
        *[
            template.text.replace(" under ", " under the terms of ")
            for template in notices
        ]
    )
    assert [[match[:3] for match in matches] for matches in results] == [
        [(t.license, t.category, 1.0)] for t in notices
    ]


def test_short_notices_allow_insertions_up_to_band_width_but_reject_incidental_matches(
    scan,
):
    # These notices are synthetic test data.
    texts = [
        f"Distributed under {'word ' * num_inserted}the MIT License"
        for num_inserted in range(18)
    ]
    assert scan(*texts) == [
        [("MIT", "permissive", 1.0, 0, len(text))] for text in texts[:17]
    ] + [[]]
    near_misses = [
        "Released under the Imaginary License at the MIT campus",
        "Licensed under CC BY 3.0, as said on page 4",
    ]
    assert scan(*near_misses) == [[], []]


@pytest.mark.parametrize(
    "notices",
    [
        ["All rights reserved"] * 20,
        [
            "Released under the MIT License",
            "Released under the terms of the MIT License",
        ]
        * 2,
        [
            "This work is licensed under the MIT License",
            "Licensed under the Apache License, Version 2.0",
        ],
        [
            "Distributed under the terms of the GNU GPL v2",
            "Distributed under the terms of the GNU GPL v3",
        ],
    ],
)
def test_notices_within_one_band_are_reported_separately(scan, notices):
    # These notices are synthetic test data.
    text = ". ".join(notices)
    assert [text[start:end] for *_, start, end in scan(text)[0]] == notices


def test_near_misses_and_notices_split_across_documents_do_not_match(scan):
    texts = [
        "Released under the Imaginary License.",
        "All rights",
        "reserved",
        MIT_GRANT[:150],
        "the MIT campus",
    ]
    assert scan(*texts) == [[]] * 5


def test_reports_spans_and_categories_and_handles_edge_cases(spark):
    text = f"😀 é Released under the MIT License.\n{random_text(random.Random(0), 2000)}\n© ALL RIGHTS  reserved!"
    licensed_row, *edge_case_rows = collect_records(
        scan_licenses(create_documents_df(spark, [(1, text), *make_edge_case_rows()]))
    )
    spans = [text[match["start"] : match["end"]] for match in licensed_row["matches"]]
    assert spans == ["Released under the MIT License", "ALL RIGHTS  reserved"]
    assert (licensed_row["licenses"], licensed_row["category"]) == (
        ["All-Rights-Reserved", "MIT"],
        "reserved",
    )
    assert edge_case_rows == [
        {"doc_id": doc_id, "licenses": [], "category": None, "matches": []}
        for doc_id, _ in make_edge_case_rows()
    ]


def test_scan_handles_invalid_utf8(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'C3FF20') || 'All rights reserved' AS text"
    )
    assert scan_licenses(docs_df).first().licenses == ["All-Rights-Reserved"]


def test_sample_corpus_matches_substring_search(spark, small_dir):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "MIT": "the MIT License",
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_source_rows(small_dir, "documents")
    }
    expected = {
        doc_id: [name for name, phrase in phrases.items() if phrase in text]
        for doc_id, text in texts.items()
    }
    assert (
        collect_column_by_key(license_notices(spark, small_dir), "doc_id", "licenses")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []

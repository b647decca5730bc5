import random
from collections import Counter

import pytest

from gapscout.llm.line_dedup import remove_repeated_runs, winnow
from gapscout.llm.queries import without_repeated_lines
from tests.helpers import (
    collect_column_by_key,
    create_df,
    collect_records,
    read_source_rows,
)
from tests.llm.corpora import create_documents_df, nulls_last_key, make_edge_case_rows


def brute_force_line_dedup(rows, min_run, long_line_words):
    """Scan every window of lines in corpus order and remove all but its first occurrence."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last_key(row[0])):
        lines = (text or "").split("\n")
        nonblank = [
            (index, line.strip(" \t\r\f\v"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r\f\v")
        ]
        spans = [
            nonblank[start : start + min_run]
            for start in range(len(nonblank) - min_run + 1)
        ]
        short_spans = [
            nonblank[start : start + n]
            for n in range(1, min_run)
            for start in range(len(nonblank) - n + 1)
        ]
        spans += [
            span
            for span in short_spans
            if sum(len(line.encode().split()) for _, line in span) > long_line_words
        ]
        removed_indices = set()
        for span in spans:
            content = tuple(line for _, line in span)
            if content in seen:
                removed_indices.update(range(span[0][0], span[-1][0] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text if removed_indices else text,
            len(removed_indices),
        )
    return Counter(results[row] for row in rows)


def collect_dedup_results(df):
    return Counter(
        (row["doc_id"], row["text"], row["removed_lines"])
        for row in collect_records(df)
    )


@pytest.mark.parametrize("min_run", [1, 4])
def test_matches_brute_force_on_low_cardinality_lines_and_edge_cases(
    spark, like_large_data, min_run
):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", " a\r", "d e", "", "one two three four five"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(120)
    ] + make_edge_case_rows()
    assert collect_dedup_results(
        remove_repeated_runs(create_documents_df(spark, rows), min_run, 4)
    ) == brute_force_line_dedup(rows, min_run, 4)


def test_reports_removed_runs_and_their_source_documents(spark):
    rows = [
        (1, "a\nb\nc\nd\ne"),
        (2, "x\nb\nc\n\nd\ne\ny\na\nb"),
        (3, "p\nq\nr\np\nq\nr\nz\na\nb\nc"),
    ]
    actual = {
        row["doc_id"]: row
        for row in collect_records(
            remove_repeated_runs(create_documents_df(spark, rows))
        )
    }
    assert actual[1] == {
        "doc_id": 1,
        "text": rows[0][1],
        "removed_lines": 0,
        "removed_runs": [],
        "repeats_of": [],
    }
    assert actual[2]["text"] == "x\ny\na\nb"
    assert actual[2]["removed_runs"] == [{"first_line": 1, "last_line": 5}]
    assert (actual[3]["text"], actual[3]["repeats_of"]) == ("p\nq\nr\nz", [1, 3])


def test_removes_two_line_duplicates_only_above_fifty_words(spark):
    def make_passage(prefix, *word_counts):
        return "\n".join(
            " ".join(f"{prefix}{line}w{n}" for n in range(count))
            for line, count in enumerate(word_counts)
        )

    passages = [
        make_passage("a", 30, 30),
        make_passage("b", 50, 1),
        make_passage("c", 2, 60),
        make_passage("d", 25, 25),
    ]
    rows = [
        *enumerate(passages),
        *((10 + n, f"top {n}\n{text}\nend {n}") for n, text in enumerate(passages)),
    ]
    actual = {
        row["doc_id"]: row
        for row in collect_records(
            remove_repeated_runs(create_documents_df(spark, rows))
        )
    }
    for n in range(3):
        assert (actual[10 + n]["text"], actual[10 + n]["repeats_of"]) == (
            f"top {n}\nend {n}",
            [n],
        )
        assert actual[10 + n]["removed_runs"] == [{"first_line": 1, "last_line": 2}]
    assert all(
        actual[doc_id]["text"] == dict(rows)[doc_id] for doc_id in (0, 1, 2, 3, 13)
    )


def test_winnowing_keeps_only_window_minima(spark):
    hashes_df = create_df(
        spark,
        "doc int, hashes array<bigint>, long_lines array<int>",
        [(1, [7, 2, 9, 8, 8, 1, 5], [])],
    )
    assert collect_column_by_key(winnow(hashes_df, 3), "place", "fingerprint") == {
        1: 2,
        3: 8,
        5: 1,
    }


def test_sample_corpus_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_source_rows(small_dir, "documents")
    ]
    assert collect_dedup_results(
        without_repeated_lines(spark, small_dir)
    ) == brute_force_line_dedup(rows, 3, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(create_documents_df(spark, [])).collect() == []

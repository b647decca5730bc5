import random
from collections import Counter

import pytest

import corpus_pipeline
from gapscout.llm.corpus import read_table
from gapscout.sources.scratch import materialize
from tests.helpers import collect_records, read_source_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows, random_text

SCHEMA = "doc_id bigint, text string, source string"


def run_pipeline_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or output_df.dtypes == docs_df.dtypes
        docs_df, results[name] = output_df, collect_records(output_df)
    return results


def test_each_stage_processes_previous_stage_output(spark, tiny_dir):
    clean_rows = [
        (n, random_text(random.Random(n + 1), 40), "web" if n < 80 else "books")
        for n in range(90)
    ]
    bad_rows = [
        # Synthetic abusive text for testing the toxicity filter.
        (100, "You stupid, pathetic idiot of a clown.", "web"),
        (101, clean_rows[0][1].replace(" ", ""), "web"),
        (102, clean_rows[1][1].replace("k", "K"), "web"),
    ]
    edge_case_rows = [(*row, None) for row in make_edge_case_rows()]
    results = run_pipeline_stages(
        spark,
        create_documents_df(spark, clean_rows + bad_rows + edge_case_rows, SCHEMA),
        tiny_dir,
    )
    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in results.items()
        if name != "packing"
    }
    assert Counter(
        row[0] for row in clean_rows + bad_rows + edge_case_rows
    ) - id_counts["toxicity"] == {100: 1}
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == {
        101: 1,
        9000: 1,
        9001: 1,
        9010: 1,
        None: 1,
    }
    assert id_counts["exact_dedup"] - id_counts["simhash_near_dedup"] == {102: 1}
    assert set(id_counts["source_mixing"]) < set(id_counts["simhash_near_dedup"])
    assert sum(id_counts["source_mixing"][n] for n in range(80, 90)) > 15
    chunks = [
        chunk
        for row in results["packing"]
        for chunk in zip(row["doc_ids"], row["starts"])
    ]
    assert (
        Counter(doc_id for doc_id, start in chunks if start == 0)
        == id_counts["source_mixing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, tiny_dir, name, stage):
    assert (
        stage(
            spark,
            materialize(read_table(spark, tiny_dir, "documents").limit(0)),
            tiny_dir,
        ).collect()
        == []
    )


def test_end_to_end_run_fills_sequences_with_distinct_documents(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_source_rows(tiny_dir, "documents")
    }
    sequences = collect_records(corpus_pipeline.run_pipeline(spark, tiny_dir))
    packed_ids = {doc_id for row in sequences for doc_id in row["doc_ids"]}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(texts) / 2
    )
    assert sum(row["n_tokens"] < 1024 for row in sequences) <= 1

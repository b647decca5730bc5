"""Pipeline that turns raw documents into packed training sequences. Part of ``gapscout.llm``.

Every stage takes a SparkSession, the previous stage's output, and the directory of the corpus
tables. All but the last preserve the input columns, regardless of their names. Null text is treated
as empty, long text is not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscout.llm.corpus import read_table
from gapscout.llm.exact_dedup import drop_exact_duplicates
from gapscout.llm.mixing import mix_documents
from gapscout.llm.near_dedup import drop_near_duplicates
from gapscout.llm.packing import assemble_sequences, pack_documents
from gapscout.llm.queries import toxicity_model
from gapscout.llm.toxicity import drop_toxic
from gapscout.sources.scratch import (
    drop_scratch_table,
    materialize,
    new_scratch_path,
    scratch_scope,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the corpus's toxicity model. Only text is scored, so empty documents are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace.

    Keeps the longest text, breaking ties by smallest id. Identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint.

    Keeps the smallest id in each cluster (nulls last). Identical rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total. Null counts as its own source."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 1,024 token ids with their ``doc_ids``."""
    return assemble_sequences(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialized in the shared checkpoint directory, so losing an executor recomputes at
    most one stage. A stage's scratch tables and input are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_path = new_scratch_path(spark)
        with scratch_scope(spark):
            result = materialize(stage(spark, docs, sf_dir), result_path)
        drop_scratch_table(docs)
        docs = result
    return docs

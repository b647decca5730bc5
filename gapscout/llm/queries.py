"""Operators with production settings, each taking a Spark session and the directory of the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.llm import toxicity
from gapscout.llm.corpus import in_fold, read_table
from gapscout.llm.exact_dedup import mark_exact_duplicates
from gapscout.llm.licenses import scan_licenses
from gapscout.llm.line_dedup import remove_repeated_runs
from gapscout.llm.mixing import build_mixing_schedule
from gapscout.llm.near_dedup import mark_near_duplicates
from gapscout.llm.packing import pack_documents
from gapscout.llm.quality import fit_quality_model, score_quality

QUALITY_THRESHOLD = 0.7
# (number of folds, holdout fold). Holdout labels are excluded from training so they can be used for evaluation.
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and flag bad lines, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*QUALITY_HOLDOUT)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _with_prediction(score_quality(docs, model), is_holdout, QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized sampling schedule with a more balanced source distribution."""
    return build_mixing_schedule(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the corpus, holding out a fifth of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic using :func:`toxicity_model`."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _with_prediction(scores, in_fold(*TOXICITY_HOLDOUT), toxicity.THRESHOLD)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses, with the span and coverage of every notice."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and cluster within Hamming distance 3."""
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 1,024-token sequences, with a checksum of its token ids."""
    packed_df = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path=tokenizer_path
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _with_prediction(
    scores: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, *scores.columns[2:]
    )

"""Block cross-validation and random hyperparameter search for the gap model."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES, GAP_LABEL, GAP_SCORE
from gapscout.model.boosting import (
    SEED,
    SETTINGS_SCHEMA,
    BoostingSettings,
    fit_on_examples,
    num_concurrent_fits,
    prepare_training_examples,
    with_probability,
)
from gapscout.model.folds import N_FOLDS, assign_block_folds, split_fold, usable_folds
from gapscout.model.metrics import METRICS, classification_metrics
from gapscout.session import run_concurrently
from gapscout.sources.literals import create_literal_df
from gapscout.sources.scratch import materialize, new_scratch_path

N_TRIALS = 50

_HELD_OUT_SCHEMA = f"trial_no bigint, fold bigint, h3_index string, {GAP_LABEL} bigint, {GAP_SCORE} double"


@dataclass(frozen=True)
class SearchSpace:
    """Lower and upper search bounds for each hyperparameter."""

    n_estimators: tuple[int, int] = (200, 1000)
    max_depth: tuple[int, int] = (3, 8)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample: tuple[float, float] = (0.6, 1.0)
    scale_pos_weight: tuple[float, float] = (1.0, 20.0)
    min_leaf_rows: tuple[int, int] = (1, 50)
    min_gain: tuple[float, float] = (1e-4, 1e-2)

    def sample(self, n_trials: int, seed: int = SEED) -> list[BoostingSettings]:
        """Sample random settings. Learning rate, class weight and minimum gain are log-uniform."""
        rng = random.Random(seed)

        def log_uniform(low: float, high: float) -> float:
            return math.exp(rng.uniform(math.log(low), math.log(high)))

        return [
            BoostingSettings(
                n_estimators=rng.randint(*self.n_estimators),
                max_depth=rng.randint(*self.max_depth),
                learning_rate=log_uniform(*self.learning_rate),
                subsample=rng.uniform(*self.subsample),
                colsample=rng.uniform(*self.colsample),
                scale_pos_weight=log_uniform(*self.scale_pos_weight),
                min_leaf_rows=rng.randint(*self.min_leaf_rows),
                min_gain=log_uniform(*self.min_gain),
            )
            for _ in range(n_trials)
        ]


@dataclass(frozen=True)
class SearchResult:
    """All search ``trials``, plus the best trial's settings, out-of-fold scores and fold metrics."""

    trials: DataFrame
    best: BoostingSettings
    held_out: DataFrame
    fold_metrics: DataFrame


def prepare_training_folds(labeled_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign folds to the labelled rows and materialize the result for reuse across fits."""
    folds_df = assign_block_folds(labeled_df, n_folds)
    return materialize(
        folds_df.selectExpr("h3_index", "market_id", "fold", GAP_LABEL, *FEATURE_NAMES)
    )


def compute_out_of_fold_scores(
    folds_df: DataFrame, trials: Sequence[BoostingSettings], seed: int = SEED
) -> DataFrame:
    """For each trial, score every test cell with a model trained on the other folds.

    Each fold's training rows are prepared once and cached for all trials. A fit is a long sequence of
    short jobs, so several fits run concurrently to keep the executors busy.
    """
    spark = folds_df.sparkSession
    fold_sizes = usable_folds(folds_df)
    row_count = folds_df.count()
    if not fold_sizes:
        return create_literal_df(spark, [], _HELD_OUT_SCHEMA)
    splits = {fold: split_fold(folds_df, fold) for fold in fold_sizes}
    examples = {
        fold: prepare_training_examples(
            train_df, row_count - fold_sizes[fold]
        ).persist()
        for fold, (train_df, _) in splits.items()
    }

    def fit_and_score(trial_no: int, settings: BoostingSettings, fold: int) -> str:
        scored_df = with_probability(
            splits[fold][1], fit_on_examples(examples[fold], settings, seed)
        )
        path = new_scratch_path(spark)
        scored_df.selectExpr(
            f"{trial_no}L AS trial_no", "fold", "h3_index", GAP_LABEL, GAP_SCORE
        ).write.parquet(path)
        return path

    trials_by_cost = sorted(
        enumerate(trials, 1),
        key=lambda trial: -trial[1].n_estimators * trial[1].max_depth,
    )
    fits = [
        partial(fit_and_score, trial_no, settings, fold)
        for trial_no, settings in trials_by_cost
        for fold in fold_sizes
    ]
    try:
        return spark.read.schema(_HELD_OUT_SCHEMA).parquet(
            *run_concurrently(spark, fits, num_concurrent_fits(spark, row_count))
        )
    finally:
        for cached_df in examples.values():
            cached_df.unpersist()


def average_fold_metrics(fold_metrics: DataFrame) -> DataFrame:
    """Return one row with each metric's unweighted mean over the folds that contain a gap."""
    return fold_metrics.filter("gap_cells > 0").selectExpr(
        *[f"avg({metric}) AS {metric}" for metric in METRICS]
    )


def block_cross_validate(
    folds_df: DataFrame, settings: BoostingSettings, seed: int = SEED
) -> DataFrame:
    """Cross-validate ``settings``, returning per-fold metrics and a row of their means with fold -1."""
    fold_metrics = materialize(
        classification_metrics(
            compute_out_of_fold_scores(folds_df, [settings], seed), ["fold"]
        )
    )
    report = fold_metrics.selectExpr(
        "fold",
        f"{folds_df.count()} - cells AS train_cells",
        "cells AS test_cells",
        "gap_cells AS test_gaps",
        *METRICS,
    )
    return report.unionByName(
        average_fold_metrics(fold_metrics).selectExpr("*", "-1L AS fold"),
        allowMissingColumns=True,
    )


def tune_model(
    folds_df: DataFrame,
    n_trials: int = N_TRIALS,
    space: SearchSpace = SearchSpace(),
    seed: int = SEED,
) -> SearchResult:
    """Run a random search on fixed folds and select the highest mean ROC AUC, breaking ties by trial order.

    The same folds are used for selection and evaluation, so the reported metrics are slightly optimistic.
    """
    if n_trials < 1:
        raise ValueError(f"a search needs at least one trial, got {n_trials}")
    candidates = space.sample(n_trials, seed)
    scores = compute_out_of_fold_scores(folds_df, candidates, seed)
    metrics = materialize(classification_metrics(scores, ["trial_no", "fold"]))
    trial_stats = metrics.groupBy("trial_no").agg(
        F.count("roc_auc").alias("folds_scored"), F.avg("roc_auc").alias("mean_auc")
    )
    stats_by_trial = {row.trial_no: row.asDict() for row in trial_stats.collect()}
    trials = [
        {
            "trial_no": trial_no,
            **asdict(settings),
            "folds_scored": 0,
            "mean_auc": None,
            **stats_by_trial.get(trial_no, {}),
        }
        for trial_no, settings in enumerate(candidates, 1)
    ]
    best_trial_no = max(
        trials, key=lambda trial: -1 if trial["mean_auc"] is None else trial["mean_auc"]
    )["trial_no"]
    report = create_literal_df(
        folds_df.sparkSession,
        [{**trial, "is_best": trial["trial_no"] == best_trial_no} for trial in trials],
        f"trial_no bigint, {SETTINGS_SCHEMA}, folds_scored bigint, mean_auc double, is_best boolean",
    )
    best_trial_filter = f"trial_no = {best_trial_no}"
    return SearchResult(
        report,
        candidates[best_trial_no - 1],
        scores.filter(best_trial_filter),
        metrics.filter(best_trial_filter),
    )

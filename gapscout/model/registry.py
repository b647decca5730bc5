"""Model registry that stores models, logs training runs and tracks the active model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.model.ensemble import TRAINED, TreeEnsemble
from gapscout.sources.literals import create_literal_df
from gapscout.sources.schemas import TREE_NODES_TYPE
from gapscout.sources.warehouse import Warehouse

MODELS = "models"
MODEL_RUNS = "model_runs"
REGISTERED_MODELS = "registered_models"

_SCHEMA = f"tree_no bigint, nodes {TREE_NODES_TYPE}, scope string, feature_date date"
_REGISTERED_SCHEMA = f"{_SCHEMA}, registered_at timestamp, model_name string"
_EPOCH_DATE = date(1970, 1, 1)


def market_scope(market_id: str | None) -> str:
    """Return the ``scope`` partition value for a market, or for all markets if ``market_id`` is None."""
    return "all" if market_id is None else f"market-{market_id}"


def run_partition(feature_date: date, market_id: str | None) -> dict[str, object]:
    """Return the output partition spec for a training run on one market or all markets."""
    return {"scope": market_scope(market_id), "feature_date": feature_date}


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of the models in a warehouse, partitioned by market scope and feature date."""

    warehouse: Warehouse

    def save_model(
        self, trees: DataFrame, feature_date: date, market_id: str | None = None
    ) -> None:
        """Save a trained model, overwriting any existing model for the same date and market."""
        self.warehouse.replace(MODELS, trees, run_partition(feature_date, market_id))

    def load_model(
        self, feature_date: date, market_id: str | None = None
    ) -> TreeEnsemble:
        """Load a saved model, whether or not it is registered."""
        return TreeEnsemble(
            self.warehouse.read(MODELS, run_partition(feature_date, market_id), _SCHEMA)
        )

    def record_run(self, run: DataFrame) -> None:
        """Add a training run to the append-only run log."""
        self.warehouse.append(
            MODEL_RUNS, run.withColumn("recorded_at", F.current_timestamp())
        )

    def register(self, feature_date: date, market_id: str | None = None) -> None:
        """Register a saved model. It is copied so that a later failed retraining cannot overwrite it."""
        trees = self.warehouse.read(
            MODELS, run_partition(feature_date, market_id), _SCHEMA
        )
        self.enter(trees, TRAINED, feature_date, market_id)

    def enter(
        self,
        trees: DataFrame,
        name: str,
        effective_date: date = _EPOCH_DATE,
        market_id: str | None = None,
    ) -> None:
        """Register any model from ``effective_date``, overwriting only an entry with the same scope, date and name."""
        entry_df = trees.select(
            "tree_no", "nodes", F.current_timestamp().alias("registered_at")
        )
        self.warehouse.replace(
            REGISTERED_MODELS,
            entry_df,
            {**run_partition(effective_date, market_id), "model_name": name},
        )

    def withdraw(
        self, name: str, effective_date: date, market_id: str | None = None
    ) -> None:
        """Deregister an entry if it exists."""
        partition = {**run_partition(effective_date, market_id), "model_name": name}
        if self.warehouse.exists(REGISTERED_MODELS, partition):
            self.enter(
                create_literal_df(self.warehouse.spark, [], _SCHEMA),
                name,
                effective_date,
                market_id,
            )

    def registered_model(
        self, as_of: date, market_id: str | None = None, disregarding: str | None = None
    ) -> TreeEnsemble:
        """Return the model active on ``as_of``, ignoring any entry for that exact date named ``disregarding``."""
        scope = market_scope(market_id)
        models = self.warehouse.read(
            REGISTERED_MODELS, {"scope": scope}, _REGISTERED_SCHEMA
        )
        effective_date = F.col("feature_date")
        name = F.col("model_name")
        eligible_df = models.filter(
            (effective_date < as_of)
            | (effective_date == as_of) & ~name.eqNullSafe(disregarding)
        )
        latest = eligible_df.agg(
            F.max(F.struct(effective_date, "registered_at", name))
        ).first()[0]
        if latest is None:
            raise LookupError(f"no model for scope {scope} was registered by {as_of}")
        entry_df = models.filter(
            (effective_date == latest.feature_date) & (name == latest.model_name)
        )
        return TreeEnsemble(entry_df, latest.model_name)

"""Default argument values and shared helpers for the queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gapscout.model.ensemble import TreeEnsemble
from gapscout.model.registry import ModelRegistry
from gapscout.sources.tables import SourceTables
from gapscout.sources.warehouse import Warehouse

# Planning calendar. Runs are on Mondays; features are rebuilt after two weeks to include late-arriving data.
RUN_DATE = date(2025, 3, 10)
NEXT_RUN_DATE = RUN_DATE + timedelta(weeks=1)
LAST_RUN_DATE = RUN_DATE - timedelta(weeks=1)
REBUILD_DATE = RUN_DATE - timedelta(weeks=2)
YEAR_AGO_DATE = LAST_RUN_DATE - timedelta(weeks=52)

# Sentinel model name that selects the model registered in the warehouse.
REGISTERED = "registered"


def open_warehouse(spark: SparkSession, out: str | None) -> Warehouse:
    """Open the warehouse at ``out``, or create a scratch warehouse if ``out`` is ``None``."""
    return Warehouse.scratch(spark) if out is None else Warehouse(spark, out)


def load_saved_model(
    tables: SourceTables, warehouse: Warehouse, name: str, as_of: date
) -> TreeEnsemble:
    """Load a model by name from ``model_trees``, or the one active on ``as_of`` if the name is :data:`REGISTERED`."""
    if name == REGISTERED:
        return ModelRegistry(warehouse).registered_model(as_of)
    return TreeEnsemble.named(tables.read("model_trees"), name)


def snapshot_dates(tables: SourceTables) -> list[date]:
    """Return the sorted dates that have a stored snapshot. Collects at most one value per day of history."""
    return sorted(
        tables.read("feature_snapshots").agg(F.collect_set("feature_date")).first()[0]
    )

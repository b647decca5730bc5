"""Operators for versioned records: deduplication, validity periods (SCD Type 2) and as-of joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.ordering import OrderedGroups, first_row_per_group
from gapscout.operators.skew import (
    ROWS_PER_SHARD,
    LookupTable,
    find_skewed_keys,
    null_safe_join,
    split_skewed_groups,
)

MAX_JOINED_PERIODS = 64


def latest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the single latest row per key by ``order_by``. Rows are deduplicated map-side before the shuffle."""
    return first_row_per_group(df, keys, [F.desc(column) for column in order_by])


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the single earliest row per key by ``order_by``."""
    return first_row_per_group(df, keys, order_by)


def build_validity_periods(
    df: DataFrame,
    key: str,
    time_column: str,
    attributes: Sequence[str],
    max_rows_per_task: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Collapse a key's consecutive observations with equal attributes into one row per validity period.

    Adds ``version_no``, ``valid_from``, ``valid_to`` (null for the current version) and ``times_loaded``.
    Rows with the same key and time must be exact duplicates and are counted once. A key with more than
    ``max_rows_per_task`` rows is split across tasks by time range.
    """
    timeline = OrderedGroups([key], [time_column])

    def build_periods(
        observations: DataFrame, scan: Callable[..., DataFrame]
    ) -> DataFrame:
        states_df = observations.withColumn("state", F.struct(*attributes)).drop(
            *attributes
        )
        lagged_df = scan(
            states_df, sums={"seen": "1"}, previous={"earlier_state": "state"}
        )
        changes_df = lagged_df.filter("NOT state <=> earlier_state")
        versions_df = scan(
            changes_df,
            sums={"version_no": "1"},
            following={"successor": f"struct({time_column}, seen)"},
        )
        return versions_df.selectExpr(
            key,
            "version_no",
            "state.*",
            f"{time_column} AS valid_from",
            f"successor.{time_column} AS valid_to",
            "coalesce(successor.seen, seen_total + 1) - seen AS times_loaded",
        )

    small_df, large_df = split_skewed_groups(
        df.select(key, time_column, *attributes), [key], max_rows_per_task
    )
    result_df = build_periods(
        small_df.repartition(key).distinct(), timeline.scan_small_groups
    )
    return (
        result_df
        if large_df is None
        else result_df.unionByName(
            build_periods(timeline.slice(large_df.distinct()), timeline.scan)
        )
    )


def as_of_join(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    event_time: str,
    max_joined_periods: int = MAX_JOINED_PERIODS,
) -> DataFrame:
    """Join each event to its key's attributes as of the event time, or nulls before the first period.

    ``periods`` has the key, the attributes, and ``valid_from`` and ``valid_to`` from
    :func:`build_validity_periods`. A key with a short history is joined to all its periods. For a key
    with a long history, events and periods are unioned into one distributed timeline, so no event is
    compared with more than ``max_joined_periods`` periods.
    """
    attributes = [
        column
        for column in periods.columns
        if column not in (key, "valid_from", "valid_to")
    ]
    history = LookupTable(periods, [key])

    def range_join(events_subset: DataFrame) -> DataFrame:
        within_period = f"valid_from <= {event_time} AND ({event_time} < valid_to OR valid_to IS NULL)"
        return history.attach_to(events_subset, "left", within_period).select(
            *events.columns, *attributes
        )

    skewed_keys_df = find_skewed_keys(history.table, [key], max_joined_periods)
    if skewed_keys_df is None:
        return range_join(events)
    skewed_events_df = null_safe_join(events, skewed_keys_df, [key], "left_semi")
    skewed_periods_df = history.table.join(skewed_keys_df, key, "left_semi").withColumn(
        "_state", F.struct(*attributes)
    )
    skewed_result_df = _as_of_join_by_union(
        skewed_events_df, skewed_periods_df, key, event_time
    )
    return range_join(
        null_safe_join(events, skewed_keys_df, [key], "left_anti")
    ).unionByName(skewed_result_df)


def _as_of_join_by_union(
    events: DataFrame, periods: DataFrame, key: str, event_time: str
) -> DataFrame:
    # Periods sort before events with the same timestamp; the hash lets tied events span partitions.
    timeline = OrderedGroups([key], ["_time", "_is_event", "_spread"])
    tagged_events_df = events.selectExpr(
        "*", f"{event_time} AS _time", "true AS _is_event", "hash(*) AS _spread"
    )
    tagged_periods_df = periods.selectExpr(
        key, "_state", "valid_from AS _time", "false AS _is_event", "0 AS _spread"
    )
    unioned_df = timeline.slice(
        tagged_events_df.unionByName(tagged_periods_df, allowMissingColumns=True)
    )
    forward_filled_df = timeline.scan(unioned_df, previous={"in_force": "_state"})
    return forward_filled_df.filter("_is_event").select(*events.columns, "in_force.*")

"""Verify that the distributed ordering operators match standard window functions over the whole group."""

import math
import random
import statistics
from collections import Counter

import pytest

from gapscout.operators.ordering import (
    OrderedGroups,
    top_n_per_group,
    rank_descending,
    running_totals,
)
from gapscout.operators.quantiles import (
    AggregationSpec,
    lower_median,
    median,
    percentile,
)
from gapscout.operators.skew import LookupTable, salted_join
from gapscout.operators.versions import as_of_join, latest, build_validity_periods
from tests.helpers import (
    assert_same_rows,
    time_from_noon,
    collect_column_by_key,
    create_df,
    collect_records,
)

pytestmark = pytest.mark.usefixtures("like_large_data")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where about half the rows share a group key and a third share a value."""
    rng = random.Random(7)
    edge_values = [None, 0.0, -0.0, math.inf, -math.inf, 1.5, math.nextafter(1.5, 2)]
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", "cold", None, f"lone{row_id}"]),
            rng.choice([1.5, rng.choice(edge_values), rng.uniform(-5, 5)]),
            rng.choice([None, 1, 2, 3]),
        )
        for row_id in range(600)
    ]
    return create_df(spark, "id bigint, part string, value double, amount bigint", rows)


def test_rank_descending_matches_window_rank(skewed):
    expected = skewed.selectExpr(
        "*",
        "bigint(rank() OVER (PARTITION BY part ORDER BY value DESC NULLS LAST)) AS in_part",
        "bigint(rank() OVER (ORDER BY value DESC NULLS LAST)) AS overall",
    )
    assert_same_rows(
        rank_descending(skewed, "value", {"in_part": ["part"], "overall": []}), expected
    )


def test_ranked_partitions_are_ordered_and_balanced_with_many_ties(spark):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5D WHEN 1 THEN id / 900 END AS value"
    )
    ranked = (
        rank_descending(df, "value", {"rank": []})
        .selectExpr("spark_partition_id()", "rank")
        .collect()
    )
    assert [rank for _, rank in sorted(ranked)] == sorted(rank for _, rank in ranked)
    assert max(Counter(partition_id for partition_id, _ in ranked).values()) < 9000 / 4


@pytest.mark.parametrize(
    ("values", "ranks"),
    [([2.0, 2.0, 1.0, None], [1, 1, 3, 4]), ([None, None], [1, 1]), ([], [])],
)
def test_ties_share_rank_and_nulls_rank_last(spark, values, ranks):
    ranked = rank_descending(
        create_df(spark, "id int, value double", enumerate(values)),
        "value",
        {"rank": []},
    )
    assert collect_column_by_key(ranked, "id", "rank") == dict(enumerate(ranks))


@pytest.mark.parametrize("group", [["part"], []])
def test_scan_matches_window_functions(skewed, group):
    partition_clause = f"PARTITION BY {group[0]}" if group else ""
    expected = skewed.selectExpr(
        "*",
        f"coalesce(sum(amount) OVER ({partition_clause} ORDER BY id), 0) AS so_far",
        f"coalesce(sum(amount) OVER ({partition_clause}), 0) AS so_far_total",
        f"lag(if(id % 200 = 7, id, NULL)) IGNORE NULLS OVER ({partition_clause} ORDER BY id) AS rare",
        f"lead(amount) IGNORE NULLS OVER ({partition_clause} ORDER BY id) AS after",
    )
    groups = OrderedGroups(group, ["id"])
    sliced = groups.slice(skewed)
    scanned = groups.scan(
        sliced,
        {"so_far": "amount"},
        {"rare": "if(id % 200 = 7, id, NULL)"},
        {"after": "amount"},
    )
    assert sliced.filter("part = 'hot'").select("_slice").distinct().count() > 2
    assert_same_rows(scanned.drop("_slice"), expected)


def test_running_totals_handles_empty_input(skewed):
    assert running_totals(skewed.limit(0), [], ["id"], {"position": "1"}).isEmpty()


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(5000).selectExpr("id", "id % 2 AS part")
    plan = (
        top_n_per_group(df, ["part"], ["id"], 1000)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "row_number(), 1000, Partial" in plan


@pytest.mark.parametrize("max_gathered_rows", [0, 150, 10_000])
def test_quantiles_are_exact_for_any_group_size_threshold(skewed, max_gathered_rows):
    df = skewed.filter("value IS NULL OR abs(value) < 100")
    quantiles = {
        "mid": median("value"),
        "low": lower_median("value"),
        "p90": percentile("value", 90),
    }
    records = collect_records(df)
    expected = []
    for part in {row["part"] for row in records}:
        group = [row["value"] for row in records if row["part"] == part]
        values = sorted(value for value in group if value is not None)
        quantile_values = [None] * 3
        if values:
            quantile_values = [
                statistics.median(values),
                statistics.median_low(values),
                values[len(values) * 9 // 10],
            ]
        expected.append(
            {"part": part, **dict(zip(quantiles, quantile_values)), "rows": len(group)}
        )
    assert_same_rows(
        AggregationSpec(quantiles, {"rows": "count(*)"}).by(
            df, ["part"], max_gathered_rows
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, skewed, how):
    notes = [("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d"), ("x", "e")]
    notes_df = create_df(spark, "part string, note string", notes)
    joined = salted_join(skewed, notes_df, ["part"], how, rows_per_shard=20)
    assert_same_rows(joined, skewed.join(notes_df, "part", how))
    partition_assignments = collect_records(
        joined.selectExpr("part", "spark_partition_id() AS task")
    )
    assert (
        len({row["task"] for row in partition_assignments if row["part"] == "hot"}) > 3
    )


def test_lookup_is_not_broadcast_above_threshold(spark, skewed):
    joined = LookupTable(
        create_df(spark, "part string, note string", [("hot", "a")]), ["part"]
    ).attach_to(skewed)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == skewed.count()


def test_latest_deduplicates_by_key_and_preserves_nulls(spark):
    df = create_df(
        spark,
        "id int, time int, value string",
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")],
    )
    assert sorted(latest(df, ["id"], "time").collect()) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


@pytest.mark.parametrize("max_rows_in_task", [11, 12])
def test_reverting_to_earlier_value_starts_new_validity_period(spark, max_rows_in_task):
    states = ["a", "a", None, None, None, "a"]
    df = create_df(
        spark,
        "id int, time int, band string",
        [(1, time, state) for time, state in enumerate(states)] * 2,
    )
    periods = build_validity_periods(
        df, "id", "time", ["band"], max_rows_in_task
    ).orderBy("version_no")
    assert periods.collect() == [
        (1, 1, "a", 0, 2, 2),
        (1, 2, None, 2, 5, 3),
        (1, 3, "a", 5, None, 1),
    ]


@pytest.mark.parametrize("max_joined_periods", [0, 5, 1000])
def test_as_of_join_selects_version_valid_at_event_time(spark, max_joined_periods):
    rng = random.Random(3)
    versions = [
        ("busy", time_from_noon(hours=hour), rng.choice([None, f"v{hour}"]))
        for hour in range(2, 60, 2)
    ]
    versions += [
        ("calm", time_from_noon(hours=10), "first"),
        ("calm", time_from_noon(hours=30), "second"),
        ("unused", time_from_noon(), "never"),
    ]
    event_keys = ["busy", "busy", "calm", "unknown", None]
    events = [
        (rng.choice(event_keys), time_from_noon(hours=rng.randrange(64)))
        for _ in range(300)
    ]

    def get_band_as_of(key, time):
        candidates = [
            (since, band)
            for version_key, since, band in versions
            if version_key == key and since <= time
        ]
        return max(candidates)[1] if candidates else None

    versions_df = create_df(spark, "id string, since timestamp, band string", versions)
    periods = build_validity_periods(versions_df, "id", "since", ["band"])
    history = periods.select("id", "valid_from", "valid_to", "band")
    joined = as_of_join(
        create_df(spark, "id string, time timestamp", events),
        history,
        "id",
        "time",
        max_joined_periods,
    )
    assert_same_rows(
        joined,
        [
            {"id": key, "time": time, "band": get_band_as_of(key, time)}
            for key, time in events
        ],
    )

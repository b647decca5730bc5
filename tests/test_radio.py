"""Test radio KPIs against hand-computed cases, and streaming jobs across micro-batches, late data and restarts."""

import json
import random
from datetime import date, timedelta

import pytest

from gapscout.features.radio import recompute_window_kpis, rf_cell_features
from gapscout.sources.tables import SourceTables
from gapscout.streaming import health, windows
from gapscout.streaming.live import StreamType, start_stream
from gapscout.streaming.requests import REQUEST_STATUS, REQUEST_STATUS_SCHEMA
from gapscout.streaming.runner import StreamRunner
from gapscout.streaming.telemetry import catch_up, run_to_completion
from tests.helpers import (
    assert_same_rows,
    time_from_noon,
    append_source_file,
    run_expected_sql,
    collect_records,
    create_source_df,
    read_source_rows,
)


def compute_cell_features(spark, readings):
    samples = [
        {"sector_id": "S", "h3_index": "C", "event_time": time_from_noon(), **reading}
        for reading in readings
    ]
    return rf_cell_features(
        create_source_df(spark, "rf_samples", samples), date(2025, 3, 10)
    ).first()


def test_percentiles_use_upper_value_at_exact_boundary(spark):
    actual = compute_cell_features(
        spark,
        [{"rsrp_dbm": float(rsrp)} for rsrp in [*range(-120, -100, 2), 32767]] + [{}],
    )
    assert (actual.rsrp_p10_dbm, actual.rsrp_median_dbm, actual.rsrp_p90_dbm) == (
        -118,
        -111,
        -102,
    )
    assert (actual.weak_signal_pct, actual.sample_count) == (0.5, 10)
    assert (actual.sinr_median_db, actual.dropped_call_rate) == (None, None)


def test_throughput_ratio_ignores_zeros_and_treats_null_flag_as_off_peak(spark):
    throughputs = [(10.0, True), (20.0, True), (0.0, True), (30.0, False), (90.0, None)]
    readings = [
        {"throughput_mbps": mbps, "is_peak_hour": is_peak, "call_attempts": 8}
        for mbps, is_peak in throughputs
    ]
    actual = compute_cell_features(spark, [*readings, {"dropped_calls": 1}])
    assert (actual.throughput_degradation_ratio, actual.dropped_call_rate) == (
        0.25,
        0.025,
    )


def test_sample_on_minute_boundary_falls_in_five_sliding_windows(spark):
    samples = create_source_df(
        spark,
        "rf_samples",
        [{"sector_id": "", "h3_index": "", "event_time": time_from_noon()}],
    )
    window_starts = sorted(
        row["window_start"] for row in collect_records(recompute_window_kpis(samples))
    )
    assert window_starts == [time_from_noon(minutes=minute) for minute in range(-4, 1)]


def make_message(message_id, minute, delay=0.0, rsrp=-120.0, cell="C"):
    payload = json.dumps(
        {"sector_id": "S", "h3_index": cell, "rsrp_dbm": rsrp}
    ).encode()
    timestamps = {
        "publish_time": time_from_noon(minutes=minute),
        "arrived_at": time_from_noon(minutes=minute + delay),
    }
    return {"message_id": message_id, **timestamps, "payload": payload}


def read_kpis(warehouse):
    return warehouse.read(windows.WINDOW_KPIS, schema=windows.WINDOW_KPI_SCHEMA)


def read_episodes(warehouse):
    return warehouse.read(health.WEAK_EPISODES, schema=health.WEAK_EPISODE_SCHEMA)


@pytest.mark.parametrize(
    "failing", [f"{windows.WINDOW_KPIS}_inputs", windows.WINDOW_KPIS]
)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch, failing
):
    append_source_file(
        tmp_path,
        "rf_messages",
        [make_message(1, 0), make_message(1, 0), make_message(2, 0.5)],
    )
    sources = SourceTables(spark, str(tmp_path))
    original_replace = type(warehouse).replace_partitions

    def write_then_fail(self, table, *args):
        original_replace(self, table, *args)
        if table == failing:
            raise OSError("the machine was lost")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the machine was lost"
    ):
        patch.setattr(type(warehouse), "replace_partitions", write_then_fail)
        run_to_completion(windows.start_window_kpis, sources, warehouse)
    run_to_completion(windows.start_window_kpis, sources, warehouse)
    assert [row["sample_count"] for row in collect_records(read_kpis(warehouse))] == [
        2
    ] * 5


def test_input_appended_after_completion_updates_published_results(
    spark, warehouse, tmp_path
):
    def start_streams(messages, runner):
        return [
            *windows.start_window_kpis(messages, runner),
            *health.start_weak_episodes(messages, runner),
        ]

    for minutes in ([50, 51, 52], [52.5, 57, 61]):
        append_source_file(
            tmp_path,
            "rf_messages",
            [make_message(int(2 * minute), minute) for minute in minutes],
        )
        run_to_completion(start_streams, SourceTables(spark, str(tmp_path)), warehouse)
    assert (
        sum(row["sample_count"] for row in collect_records(read_kpis(warehouse)))
        == 5 * 6
    )
    (episode,) = collect_records(read_episodes(warehouse))
    assert (episode["first_seen"], episode["last_seen"], episode["weak_samples"]) == (
        time_from_noon(minutes=50),
        time_from_noon(minutes=61),
        6,
    )


def test_open_episode_state_persists_across_hour_boundaries(spark, warehouse, tmp_path):
    def start_episode_stream(messages, runner):
        return health.start_weak_episodes(messages, runner, lateness=timedelta(0))

    actual = []
    for minutes in (range(0, 70, 5), range(70, 130, 5), [200], [62]):
        append_source_file(
            tmp_path,
            "rf_messages",
            [make_message(minute, minute, cell=str(minute % 2)) for minute in minutes],
        )
        catch_up(start_episode_stream, SourceTables(spark, str(tmp_path)), warehouse)
        actual.append(
            [
                (row["weak_samples"], row["cells"])
                for row in collect_records(read_episodes(warehouse))
            ]
        )
    assert actual == [[], [], [(26, 2)], [(27, 2)]]


def test_windows_are_published_at_deadline_and_late_messages_are_counted(
    spark, warehouse, tmp_path
):
    sources = SourceTables(spark, str(tmp_path))
    job = windows.start_on_time_windows

    def read_message_counts():
        rows = collect_records(windows.read_windows_with_late_counts(warehouse))
        return {
            row["window_start"]: (row["on_time_messages"], row["late_messages"])
            for row in rows
        }

    append_source_file(
        tmp_path, "rf_messages", [make_message(1, 0), make_message(2, 4.5)]
    )
    catch_up(job, sources, warehouse)
    assert read_message_counts() == {
        time_from_noon(minutes=-4): (1, 0),
        time_from_noon(minutes=-3): (1, 0),
    }
    append_source_file(tmp_path, "rf_messages", [make_message(4, -10)])
    catch_up(job, sources, warehouse)
    assert sum(on_time for on_time, _ in read_message_counts().values()) == 2 + 5
    append_source_file(tmp_path, "rf_messages", [make_message(3, 0, delay=5)])
    run_to_completion(job, sources, warehouse)
    actual = read_message_counts()
    assert [actual[time_from_noon(minutes=minute)] for minute in range(-4, 2)] == [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (1, 0),
    ]


def test_late_reading_merges_two_open_episodes_after_restart(
    spark, warehouse, tmp_path
):
    sources = SourceTables(spark, str(tmp_path))
    append_source_file(
        tmp_path,
        "rf_messages",
        [
            make_message(1, 0),
            make_message(2, 3, rsrp=-80.0),
            make_message(3, 10),
            make_message(4, 15.01),
        ],
    )
    catch_up(health.start_weak_episodes, sources, warehouse)
    append_source_file(
        tmp_path,
        "rf_messages",
        [make_message(5, 5, delay=600, rsrp=-140.0, cell="D"), make_message(1, 0)],
    )
    run_to_completion(health.start_weak_episodes, sources, warehouse)
    episode = {
        "first_seen": time_from_noon(),
        "last_seen": time_from_noon(minutes=10),
        "weak_samples": 3,
        "min_rsrp_dbm": -140.0,
        "cells": 2,
    }
    assert collect_records(read_episodes(warehouse)) == [{"sector_id": "S", **episode}]


def test_running_stream_processes_requests_as_they_arrive(
    spark, tiny_dir, warehouse, tmp_path
):
    requests = read_source_rows(tiny_dir, "scenario_requests")
    append_source_file(tmp_path, "scenario_requests", requests[:10])
    runner = StreamRunner(warehouse, trigger_interval=timedelta(seconds=1))
    (query,) = start_stream(
        StreamType.REQUEST_STATUS, SourceTables(spark, f"{tmp_path},{tiny_dir}"), runner
    )
    try:
        query.processAllAvailable()
        assert warehouse.read(REQUEST_STATUS).count() == 10
        append_source_file(tmp_path, "scenario_requests", requests[10:])
        query.processAllAvailable()
    finally:
        query.stop()
    status_df = warehouse.read(REQUEST_STATUS, schema=REQUEST_STATUS_SCHEMA)
    assert_same_rows(status_df, run_expected_sql("request_status_stream", tiny_dir))

"""Tests for parsing, validation and idempotent loads. All corrupt records and personal data are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from gapscout.ingest.inventory import validate_inventory
from gapscout.ingest.telemetry import (
    extract_valid_samples,
    parse_telemetry,
    extract_dead_letters,
)
from gapscout.plans import ingestion
from gapscout.session import session_settings
from gapscout.sources.exports import read_export_lines
from gapscout.sources.schemas import TELEMETRY_FIELDS
from gapscout.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    time_from_noon,
    collect_column_by_key,
    make_grid_cell,
    collect_records,
    create_source_df,
)

HEADER = "tower_id,sector_id,latitude,longitude,spectrum_band,tilt_deg,site_type,commissioned_date"

LINE_ERRORS = {
    "T,S,90,-180,,,,": None,
    "T,S, 1e1 ,+.5,600,5.,,2024-02-29": None,
    '"T","S","1","2","","","",""': None,
    "T,S,91,181,,,,": "latitude 91.0 out of range; longitude 181.0 out of range",
    "T,S,1,-999.50,,bad,,": "longitude -999.5 out of range",
    "T,S,3e7,-123456789.25,,,,": "latitude 30000000.0 out of range; longitude -123456789.25 out of range",
    "T,S,abc,181,,,,": "invalid lat/lon",
    "T,S,NaN,1,,,,": "invalid lat/lon",
    "T,S, ,1,,,,": "invalid lat/lon",
    'T,S,1,"2,5",,,,': "invalid lat/lon",
    ',S,"",abc,,,,': "Missing required fields: ['tower_id', 'latitude']",
    "T,S,1,2,,4d,,": "invalid value",
    "T,S,1,2,,0x1p3,,": "invalid value",
    "T,S,1,2,,,,2023-02-29": "invalid value",
    "T,S,1,2,,,,2023-2-1": "invalid value",
    "T,S,1,2": "malformed line",
    "T,S,1,2,,,,,": "malformed line",
    'T,S,1,2,,,"open,': "malformed line",
    " ": "malformed line",
}


def create_export_df(spark, lines, first_line_no=1):
    numbered_lines = enumerate(lines, first_line_no)
    file_metadata = {"file_name": "a.csv", "export_date": date(2025, 3, 8)}
    rows = [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    return create_source_df(spark, "inventory_lines", rows)


def test_reports_first_validation_error_per_line(spark):
    assert (
        collect_column_by_key(
            validate_inventory(create_export_df(spark, [HEADER, "", *LINE_ERRORS])),
            "record",
            "error",
        )
        == LINE_ERRORS
    )


def test_file_without_header_is_malformed(spark):
    assert (
        validate_inventory(create_export_df(spark, ["T,S,1,2,,,,"], first_line_no=2))
        .first()
        .error
        == "malformed line"
    )


def test_trims_spectrum_band_and_preserves_other_text(spark):
    long_text = 'a ""long"", note ' * 5000
    lines = [
        f"\ufeff{HEADER}",
        "T,1,1,2,\t700 ,, château ,",
        'T,2,1,2,mmwave,,"pole ""slim""",',
        f'T,3,1,2,mmWave,,"{long_text}",',
    ]
    result_df = (
        validate_inventory(create_export_df(spark, lines))
        .orderBy("line_no")
        .select("spectrum_band", "site_type", "error")
    )
    assert result_df.collect() == [
        ("700", " château ", None),
        (None, 'pole "slim"', None),
        ("mmWave", long_text.replace('""', '"'), None),
    ]


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 2000)
    ]
    (tmp_path / "east_2025-03-09.csv").write_text("\r\n".join(lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        result_df = read_export_lines(spark, str(tmp_path))
    assert collect_column_by_key(result_df, "line_no", "line_text") == dict(
        enumerate(lines, 1)
    )
    assert result_df.select("file_name", "export_date").distinct().collect() == [
        ("east_2025-03-09.csv", date(2025, 3, 9))
    ]


def test_csv_load_uses_per_file_headers_and_is_idempotent(tmp_path, warehouse):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text(
        "tower_id,sector_id,latitude,longitude\nT1,S1,1,2\nT1,S1,1,2\nT1,S2,x,2\n"
    )
    ingestion.load_inventory_csv(str(exports_dir), warehouse)
    (exports_dir / "b.csv").write_text(
        "longitude,latitude,extra,sector_id,tower_id\n4,3,?,S3,T2\n"
    )
    load_result = ingestion.load_inventory_csv(str(exports_dir), warehouse)
    assert sorted(load_result.curated.select("sector_id", "latitude").collect()) == [
        ("S1", 1.0),
        ("S1", 1.0),
        ("S3", 3.0),
    ]
    assert load_result.dead_letters.select("domain", "record").collect() == [
        ("network_inventory", "T1,S2,x,2")
    ]
    assert load_result.curated.filter("ingested_at IS NULL").isEmpty()


def test_out_of_order_and_replayed_upserts_match_single_batch(
    spark, tiny, warehouse, tmp_path
):
    lines_df = tiny.read("inventory_lines")
    inventory_df = tiny.read("network_inventory")
    batch_df = ingestion.upsert_inventory(
        lines_df, inventory_df, Warehouse(spark, str(tmp_path / "other"))
    )
    for day in (8, 10, 9, 10):
        incremental_df = ingestion.upsert_inventory(
            lines_df.filter(f"day(export_date) = {day}"), inventory_df, warehouse
        )
    assert_same_rows(incremental_df, batch_df)
    assert {row["change_kind"] for row in collect_records(incremental_df)} == {
        "inserted",
        "updated",
        "unchanged",
    }


@pytest.mark.parametrize(
    "patterns", [["2025-03-08", "2025-03-09/east", "2025-03-09/west"], ["*/*", "*/*"]]
)
def test_loads_all_exports_with_same_file_name(tmp_path, warehouse, patterns):
    exports = {
        "2025-03-08": "tower_id,sector_id,latitude,longitude\nT,S1,1,2\nbad\n",
        "2025-03-09/east": "longitude,latitude,sector_id,tower_id\n4,3,S2,T\nbad\n",
        "2025-03-09/west": "sector_id,tower_id,latitude,longitude\nS3,T,5,6\nbad\n",
    }
    for subdir, text in exports.items():
        (tmp_path / "exports" / subdir).mkdir(parents=True)
        (tmp_path / "exports" / subdir / "towers.csv").write_text(text)
    for pattern in patterns:
        load_result = ingestion.load_inventory_csv(
            f"{tmp_path}/exports/{pattern}", warehouse
        )
    actual = load_result.curated.selectExpr(
        "sector_id", "latitude", "line_no", "day(export_date)"
    ).collect()
    assert sorted(actual) == [("S1", 1.0, 2, 8), ("S2", 3.0, 2, 9), ("S3", 5.0, 2, 9)]
    assert load_result.dead_letters.count() == 3


def test_append_new_reads_only_target_partitions(spark, warehouse):
    warehouse.append_new(
        "table", spark.range(2).selectExpr("id", "1 AS day"), ["id"], ["day"]
    )
    corrupt_partition_dir = Path(warehouse.path("table", {"day": 0}))
    corrupt_partition_dir.mkdir()
    (corrupt_partition_dir / "part-0.parquet").write_text("deliberately not Parquet")
    warehouse.append_new(
        "table", spark.range(3).selectExpr("id", "1 AS day"), ["id"], ["day"]
    )
    assert warehouse.read("table", {"day": 1}).count() == 3


def test_kpi_backfill_preserves_windows_outside_archive_range(spark, warehouse):
    def backfill_and_count_samples(*minute_offsets):
        event_times = [
            datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=offset)
            for offset in minute_offsets
        ]
        samples = [
            {
                "sector_id": "S",
                "h3_index": "C",
                "rsrp_dbm": -90.0,
                "event_time": event_time,
            }
            for event_time in event_times
        ]
        history_df = ingestion.backfill_window_kpis(
            create_source_df(spark, "rf_samples", samples), warehouse
        )
        return sum(row["sample_count"] for row in collect_records(history_df))

    assert backfill_and_count_samples(-5000, -2, 0, 30, 60) == 5 * 5
    assert backfill_and_count_samples(0, 30, 60) == 5 * 5
    assert backfill_and_count_samples(0, 60, 90) == 5 * 5


def test_customer_load_drops_pii_text_and_is_idempotent(spark, warehouse):
    common_fields = {
        "holder_name": "Invented Person",
        "care_note": "invented note",
        "ingested_at": time_from_noon(),
    }
    base_account = {
        "updated_at": time_from_noon(),
        "latitude": 10.0,
        "longitude": 20.0,
        **common_fields,
    }
    accounts = [
        {"subscriber_id": 1, **base_account, "monthly_revenue_usd": -5.0, "nps": 11},
        {
            "subscriber_id": 2,
            **base_account,
            "monthly_revenue_usd": 50.0,
            "churned": True,
            "nps": 0,
        },
        {"subscriber_id": 3, **base_account},
        {
            "subscriber_id": 3,
            "updated_at": time_from_noon(days=1),
            "latitude": 0.0,
            "longitude": 0.0,
            **common_fields,
        },
    ]
    subscribers_df = create_source_df(spark, "subscriber_records", accounts)
    grid_df = create_source_df(spark, "grid_cells", [make_grid_cell(1, 10.0, 20.0)])
    for _ in range(2):
        load_result = ingestion.load_customers(
            subscribers_df, grid_df, warehouse, date(2025, 3, 10)
        )
    totals_df = load_result.curated.select(
        "subscribers",
        "churned_subscribers",
        "monthly_revenue_usd",
        "nps_answers",
        "detractors",
    )
    assert totals_df.collect() == [(2, 1, -5.0, 1, 1)]
    assert load_result.dead_letters.select("subscriber_id").collect() == [(3,)]
    curated_df = warehouse.read("customer_commercial")
    dead_letters_df = warehouse.read("dead_letter_customer_commercial")
    assert not {"subscriber_id", "latitude", "longitude"} & set(curated_df.columns)
    assert "nvented" not in str(
        collect_records(curated_df) + collect_records(dead_letters_df)
    )


def test_retry_completes_partial_geospatial_load(tiny, warehouse):
    layers_df = tiny.read("geo_layers")
    grid_df = tiny.read("grid_cells")
    ingestion.load_geospatial(layers_df.filter("layer < 'road'"), grid_df, warehouse)
    load_result = ingestion.load_geospatial(layers_df, grid_df, warehouse)
    stored_df = load_result.curated.select("geo_id").union(
        load_result.dead_letters.select("geo_id")
    )
    assert_same_rows(stored_df, layers_df.select("geo_id").distinct())


ID_FIELDS_JSON = b'"sector_id":"S","h3_index":"C"'
PAYLOAD_REJECTION_REASONS = {
    b"{%s}" % ID_FIELDS_JSON: None,
    b' \n{"h3_index" : "", "sector_id":"", "cqi":null, "device":{"a":1,"a":[2]}}\n': None,
    b'{%s,"cqi":7,"rsrp_dbm":-1e2,"call_attempts":-0,"is_peak_hour":false,"CQI":"x","_mark":[1]}'
    % ID_FIELDS_JSON: None,
    b'{"sector_id":"\xff","h3_index":"C"}': "encoding",
    b'{"sector_id":"\xed\xa0\x80","h3_index":"C"}': "encoding",
    b"": "malformed",
    b"null": "malformed",
    b"7": "malformed",
    b"[{%s}]" % ID_FIELDS_JSON: "malformed",
    b"{%s" % ID_FIELDS_JSON: "malformed",
    b"{%s,}" % ID_FIELDS_JSON: "malformed",
    b"{%s} trailing" % ID_FIELDS_JSON: "malformed",
    b"{%s}]" % ID_FIELDS_JSON: "malformed",
    b"{%s}{%s}" % (ID_FIELDS_JSON, ID_FIELDS_JSON): "malformed",
    b'{%s},{"_mark":"0"}' % ID_FIELDS_JSON: "malformed",
    b'{}],"values":[{},{%s}' % ID_FIELDS_JSON: "malformed",
    b"{'sector_id':'S','h3_index':'C'}": "malformed",
    b'{%s,"sinr_db":"7.5"}' % ID_FIELDS_JSON: "malformed",
    b'{%s,"sinr_db":NaN}' % ID_FIELDS_JSON: "malformed",
    b'{%s,"sinr_db":true}' % ID_FIELDS_JSON: "malformed",
    b'{%s,"call_attempts":2.0}' % ID_FIELDS_JSON: "malformed",
    b'{%s,"call_attempts":2e0}' % ID_FIELDS_JSON: "malformed",
    b'{%s,"is_peak_hour":1}' % ID_FIELDS_JSON: "malformed",
    b'{"sector_id":5}': "malformed",
    b"{}": "missing_fields",
    b'{"sector_id":"S","h3_index":null}': "missing_fields",
    b'{"inner":{%s}}' % ID_FIELDS_JSON: "missing_fields",
}


def create_messages_df(spark, payloads):
    return create_source_df(
        spark,
        "rf_messages",
        [
            {"message_id": message_id, "payload": payload}
            for message_id, payload in enumerate(payloads)
        ],
    )


def test_accepts_only_strict_json_objects_matching_schema(spark):
    parsed = sorted(
        collect_records(
            parse_telemetry(create_messages_df(spark, PAYLOAD_REJECTION_REASONS))
        ),
        key=lambda row: row["message_id"],
    )
    assert {
        payload: row["reason"]
        for payload, row in zip(PAYLOAD_REJECTION_REASONS, parsed)
    } == PAYLOAD_REJECTION_REASONS
    assert all(
        bool(row["error"]) == bool(row["reason"]) and row["record"] is not None
        for row in parsed
    )


def reference_rejection_reason(payload: bytes) -> str | None:
    """Return the expected rejection reason, or None if valid, using strict standard library JSON parsing."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        body = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError as exc:
        return "encoding" if isinstance(exc, UnicodeDecodeError) else "malformed"
    if not isinstance(body, dict):
        return "malformed"
    python_types = {
        "string": (str,),
        "double": (int, float),
        "bigint": (int,),
        "boolean": (bool,),
    }
    present_fields = {
        field: value
        for field, value in body.items()
        if field in TELEMETRY_FIELDS and value is not None
    }
    if any(
        type(value) not in python_types[TELEMETRY_FIELDS[field]]
        for field, value in present_fields.items()
    ):
        return "malformed"
    return (
        None if {"sector_id", "h3_index"} <= set(present_fields) else "missing_fields"
    )


def test_single_byte_mutations_match_reference_parser_and_route_to_exactly_one_table(
    spark,
):
    valid_payload = b'{"cqi":10, "sector_id":"S","rsrp_dbm":-90.5,"is_peak_hour":true,"dropped_calls":0,"h3_index":"C"}'
    replacements = [b"", *(bytes([byte]) for byte in b'{}[]",:.-+0e\\ \n\x00\xff')]
    payloads = [
        valid_payload[:position]
        + replacement
        + valid_payload[position + bytes_removed :]
        for position in range(len(valid_payload) + 1)
        for replacement in replacements
        for bytes_removed in (0, 1)
    ]
    messages_df = create_messages_df(spark, payloads)
    valid_df = extract_valid_samples(messages_df).selectExpr(
        "message_id", "string(NULL) AS reason"
    )
    actual = valid_df.union(
        extract_dead_letters(messages_df).select("message_id", "reason")
    ).collect()
    assert [
        (payloads[message_id], reason) for message_id, reason in sorted(actual)
    ] == [(payload, reference_rejection_reason(payload)) for payload in payloads]


def test_reports_missing_required_fields(spark):
    actual = (
        parse_telemetry(create_messages_df(spark, [b"{}"]))
        .select("missing_fields", "error")
        .first()
    )
    assert actual == (
        "sector_id,h3_index",
        "Missing required fields: ['sector_id', 'h3_index']",
    )


@pytest.mark.parametrize(
    ("sent", "kept"),
    [(b"-140", -140.0), (b"-44", -44.0), (b"-140.1", None), (b"-43.9", None)],
)
def test_out_of_range_rsrp_is_nulled_and_flagged(spark, sent, kept):
    sample = extract_valid_samples(
        create_messages_df(spark, [b'{%s,"rsrp_dbm":%s}' % (ID_FIELDS_JSON, sent)])
    ).first()
    assert (sample.rsrp_dbm, sample.rsrp_clipped) == (kept, kept is None)

"""Radio telemetry ingestion: strict parsing of queue messages and range checks on measurements.

All transformations are stateless, so they work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.ingest.validation import dead_letters, missing_fields, require_fields
from gapscout.sources.schemas import TELEMETRY_FIELDS, to_ddl

DOMAIN = "rf_performance"
REQUIRED_FIELDS = ("sector_id", "h3_index")
# Inclusive ranges that a handset can report. RSRP is in dBm, SINR is in dB and CQI is unitless.
MEASUREMENT_RANGES = {"rsrp_dbm": (-140, -44), "sinr_db": (-20, 30), "cqi": (0, 15)}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_TEXT_FIELDS = tuple(
    field for field, data_type in TELEMETRY_FIELDS.items() if data_type == "string"
)


def _build_fast_path_pattern() -> str:
    """Build a regex for the common case: a flat object of schema fields with simple values and all required fields.

    A matching message is guaranteed to be valid. Other messages may still be valid and need full validation.
    """
    space = r"[ \t\r\n]*+"
    integer = r"-?+(?:0|[1-9][0-9]{0,17}+)"
    value_patterns = {
        "string": r'"[^"\\\x00-\x1f]{0,999}+"',
        "double": rf"(?:{integer}(?:\.[0-9]{{1,18}}+)?+|null)",
        "bigint": rf"(?:{integer}|null)",
        "boolean": "(?:true|false|null)",
    }
    required_lookaheads = "".join(
        f'(?=.*?"{field}"{space}:)' for field in REQUIRED_FIELDS
    )
    member = "|".join(
        f'{field}"{space}:{space}{value_patterns[data_type]}'
        for field, data_type in TELEMETRY_FIELDS.items()
    )
    return rf'(?s)\A{required_lookaheads}{space}\{{{space}(?:"(?:{member}){space}(?:,{space}(?=")|(?=\}})))++\}}{space}\z'


def _matches_fast_path() -> Column:
    return F.is_valid_utf8("text") & F.col("text").rlike(_build_fast_path_pattern())


def _parse_strict_json() -> Column:
    """Parse ``text`` into a typed struct, or return null unless it is exactly one JSON object matching the schema.

    Spark's JSON reader ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array between two sentinels, which keep their positions only if it is a single value.
    The sentinels contain the text's hash, so the payload cannot spoof them. The reader also coerces any
    value to a string, so string fields are read as variants and type-checked.
    """
    text_hash = F.xxhash64("text").cast("string")
    sentinel = F.concat(F.lit('{"_mark":"'), text_hash, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        F.col("text"),
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields_ddl = to_ddl(
        {
            **TELEMETRY_FIELDS,
            **dict.fromkeys(_TEXT_FIELDS, "variant"),
            "_mark": "string",
        }
    )

    def validate_and_cast(parsed: Column) -> Column:
        leading, body, trailing = (
            F.get(parsed["values"], position) for position in range(3)
        )
        conditions = [
            parsed["fault"].isNull(),
            body.isNotNull(),
            leading["_mark"] == text_hash,
            trailing["_mark"] == text_hash,
        ]
        for field in _TEXT_FIELDS:
            conditions.append(
                body[field].isNull()
                | F.schema_of_variant(body[field]).isin("STRING", "VOID")
            )
        typed_fields = [
            body[field].try_cast(data_type).alias(field)
            for field, data_type in TELEMETRY_FIELDS.items()
        ]
        return F.when(reduce(and_, conditions), F.struct(*typed_fields))

    parsed = F.from_json(
        wrapped_json,
        f"values array<struct<{fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), validate_and_cast)[0]


def parse_telemetry(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with its typed fields, and add ``reason``, ``missing_fields``, ``error`` and ``record``.

    ``reason`` and ``error`` are null for a valid message: exactly one strict JSON object in UTF-8, with
    non-null sector and cell ids, whose schema fields are either null or of the declared type.
    """
    envelope_cols = [column for column in messages.columns if column != "payload"]
    is_utf8 = F.is_valid_utf8("text")
    is_parsed = F.col("fields").isNotNull()
    fields = F.when(
        _matches_fast_path(), F.from_json("text", to_ddl(TELEMETRY_FIELDS))
    ).when(is_utf8, _parse_strict_json())
    missing = missing_fields(REQUIRED_FIELDS)
    validation_cols = {
        "reason": F.when(is_parsed, F.when(missing.isNotNull(), "missing_fields"))
        .when(is_utf8, "malformed")
        .otherwise("encoding"),
        "missing_fields": F.when(is_parsed, missing),
        "error": F.when(is_parsed, require_fields(REQUIRED_FIELDS))
        .when(is_utf8, "payload is not one JSON object with the declared field types")
        .otherwise("payload is not valid UTF-8"),
        "record": F.when(is_utf8, F.col("text")).otherwise(
            F.concat(F.lit("hex:"), F.hex("text"))
        ),
    }
    # Wrap the parser in explode() so it runs once per message and predicate pushdown cannot duplicate it.
    parsed = _decode_payload(messages).withColumn("fields", F.explode(F.array(fields)))
    return (
        parsed.select("*", "fields.*")
        .withColumns(validation_cols)
        .select(*envelope_cols, *TELEMETRY_FIELDS, *validation_cols)
    )


def _decode_payload(messages: DataFrame) -> DataFrame:
    return messages.withColumn("text", F.col("payload").cast("string"))


def in_range_sql(measurement: str) -> str:
    """Return a SQL predicate that checks whether a measurement is within its valid range."""
    low, high = MEASUREMENT_RANGES[measurement]
    return f"({measurement} >= {low} AND {measurement} <= {high})"


def nullify_out_of_range(samples: DataFrame) -> DataFrame:
    """Set out-of-range measurements to null without dropping rows. ``rsrp_clipped`` flags a nullified RSRP."""
    cleaned_cols = {
        column: F.expr(f"if({in_range_sql(column)}, {column}, NULL)")
        for column in MEASUREMENT_RANGES
    }
    return samples.withColumns(
        {
            **cleaned_cols,
            "rsrp_clipped": F.expr(f"coalesce(NOT {in_range_sql('rsrp_dbm')}, false)"),
        }
    )


def extract_valid_samples(messages: DataFrame) -> DataFrame:
    """Return valid messages as range-checked samples, using publish time as event time."""
    valid_messages = parse_telemetry(messages).filter("reason IS NULL")
    samples = valid_messages.selectExpr(
        "message_id", "publish_time AS event_time", "arrived_at", *TELEMETRY_FIELDS
    )
    return nullify_out_of_range(samples)


def extract_dead_letters(messages: DataFrame) -> DataFrame:
    """Return invalid messages as dead-letter records. Messages that match the fast path are not parsed."""
    slow_path_messages = (
        _decode_payload(messages).filter(~_matches_fast_path()).drop("text")
    )
    return dead_letters(
        parse_telemetry(slow_path_messages),
        DOMAIN,
        ["message_id", "arrived_at", "reason", "missing_fields"],
    )


def filter_attributable_samples(samples: DataFrame) -> DataFrame:
    """Keep archived samples with non-null sector and cell ids."""
    return samples.filter(
        " AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS)
    )

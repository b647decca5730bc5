"""Strict JSON parsing, canonical serialization and JSON Schema validation."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# (keyword, type it applies to, comparison that the value or its length must satisfy against the bound)
_BOUND_KEYWORDS = (
    ("minimum", "number", operator.ge),
    ("maximum", "number", operator.le),
    ("exclusiveMinimum", "number", operator.gt),
    ("exclusiveMaximum", "number", operator.lt),
    ("minLength", "string", operator.ge),
    ("maxLength", "string", operator.le),
    ("minItems", "array", operator.ge),
    ("maxItems", "array", operator.le),
)
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_MAX_EXACT_INTEGER = 2**53


def parse_strict_json(text: str) -> object:
    """Parse JSON text, raising ``ValueError`` on duplicate keys, non-finite numbers or invalid Unicode."""
    try:
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def to_canonical_json(value: object) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping. Equal parsed values give identical output."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def validate_schema_keywords(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` for unsupported keywords, which :func:`iter_schema_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := set(schema)
        - _ANNOTATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - {keyword for keyword, _, _ in _BOUND_KEYWORDS}
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", ()),
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        validate_schema_keywords(subschema)


def iter_schema_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and failing keyword of each schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} not allowed"]
        return
    json_types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[json_type]
        for json_type in ([json_types] if isinstance(json_types, str) else json_types)
    ):
        yield f"{path} type"
        return
    for keyword, allowed in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema and to_canonical_json(value) not in (
            to_canonical_json(parse_strict_json(to_canonical_json(choice)))
            for choice in allowed
        ):
            yield f"{path} {keyword}"
    for keyword, json_type, compare in _BOUND_KEYWORDS:
        applies = keyword in schema and type(value) in _TYPES[json_type]
        if applies and not compare(
            value if json_type == "number" else len(value), schema[keyword]
        ):
            yield f"{path} {keyword}"
    if "anyOf" in schema and all(
        any(iter_schema_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path} pattern"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, item in sorted(value.items()):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(item, property_schema, f"{path}.{name}")


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    if len(value := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return value


def _parse_number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return (
        int(value) if value.is_integer() and abs(value) <= _MAX_EXACT_INTEGER else value
    )

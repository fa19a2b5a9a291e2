"""JSON Schema validation using built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    concat,
    flatten,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# Patterns matching the Spark variant type names for each JSON type.
_TYPE_PATTERNS = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def schema_violations(value: Column, schema: Mapping, path: str) -> Column:
    """Return an array of ``schema`` validation errors for the variant ``value``; empty if it is valid or SQL NULL.

    Raises ``ValueError`` for unsupported keywords, so that unchecked values are never reported as valid.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"cannot check {sorted(unsupported)} at {path}")
    keyword_errors = array(
        *(
            when(is_violated, f"{path}: {message}")
            for message, is_violated in _keyword_checks(value, schema)
        )
    )
    errors = [array_compact(keyword_errors.cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        errors.append(
            schema_violations(
                try_element_at(_fields(value), lit(name)), subschema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        items = try_variant_get(value, "$", "array<variant>")
        item_errors = transform(
            items, lambda item: schema_violations(item, schema["items"], f"{path}[]")
        )
        errors.append(coalesce(flatten(item_errors), array()))
    return when(value.isNotNull(), array_distinct(concat(*errors))).otherwise(array())


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    number = when(_has_type(value, "number"), try_variant_get(value, "$", "double"))
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield f"not of type {' or '.join(types)}", ~_has_type(value, *types)
    if "enum" in schema:
        choices = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        yield "not one of the allowed values", ~to_json(value).isin(*choices)
    if "minimum" in schema:
        yield f"below {schema['minimum']}", number < schema["minimum"]
    if "maximum" in schema:
        yield f"above {schema['maximum']}", number > schema["maximum"]
    for name in schema.get("required", ()):
        yield f"lacks {name}", ~map_contains_key(_fields(value), name)
    if schema.get("additionalProperties", True) is not True:
        if schema["additionalProperties"] is not False:
            raise ValueError("additionalProperties must be true or false")
        allowed_keys = lit(list(schema.get("properties", ()))).cast("array<string>")
        yield "has unknown properties", size(
            array_except(map_keys(_fields(value)), allowed_keys)
        ) > 0


def _fields(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _has_type(value: Column, *types: str) -> Column:
    return schema_of_variant(value).rlike(
        f"^({'|'.join(_TYPE_PATTERNS[name] for name in types)})"
    )

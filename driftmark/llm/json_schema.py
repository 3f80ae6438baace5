"""Compile JSON Schemas into column expressions that validate variant values."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    exists,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    try_variant_get,
    when,
)

from driftmark.llm.columns import let

# Regexes matching the start of each type's canonical JSON representation.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": "[-0-9]",
    "integer": r"-?[0-9]+(\.0)?$",
    "boolean": "[tf]",
    "null": "n",
}
_VALUE_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
}
_NESTED_KEYWORDS = {"required", "properties", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's distinct `schema` violations as `path:keyword` strings. SQL NULL has no violations.

    Supports type, enum, minimum, maximum, minLength, maxLength, pattern, required, properties, items and boolean
    additionalProperties. Any other validation keyword raises ValueError rather than being silently ignored.
    """
    unsupported = (
        set(schema) - _VALUE_KEYWORDS - _NESTED_KEYWORDS - _ANNOTATION_KEYWORDS
    )
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"the schema of {path} has rules that cannot be checked: {sorted(unsupported) or dict(schema)}"
        )
    return let(
        value,
        lambda variant: _union_arrays(
            when(
                variant.isNotNull(),
                array(*_build_checks(variant, schema, path), _empty_string_array()),
            )
        ),
    )


def _build_checks(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    """Yield one column per constraint, evaluating to an array of violations or null."""
    json_text = to_json(value)

    def as_type(json_type: str, data_type: str) -> Column:
        return when(
            json_text.rlike(f"^{_TYPE_PATTERNS[json_type]}"),
            try_variant_get(value, "$", data_type),
        )

    def violation_if(condition: Column, keyword: str, error_path: str = path) -> Column:
        return when(condition, array(lit(f"{error_path}:{keyword}")))

    number = as_type("number", "double")
    string = as_type("string", "string")
    fields = as_type("object", "map<string, variant>")
    properties = schema.get("properties", {})
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield violation_if(
            ~json_text.rlike(
                "|".join(f"^{_TYPE_PATTERNS[name]}" for name in allowed_types)
            ),
            "type",
        )
    if "enum" in schema:
        yield violation_if(
            ~json_text.isin(
                [
                    to_json(parse_json(lit(json.dumps(member))))
                    for member in schema["enum"]
                ]
            ),
            "enum",
        )
    for operand, min_keyword, max_keyword in (
        (number, "minimum", "maximum"),
        (length(string), "minLength", "maxLength"),
    ):
        if min_keyword in schema:
            yield violation_if(operand < schema[min_keyword], min_keyword)
        if max_keyword in schema:
            yield violation_if(operand > schema[max_keyword], max_keyword)
    if "pattern" in schema:
        yield violation_if(~string.rlike(schema["pattern"]), "pattern")
    for name in schema.get("required", ()):
        yield violation_if(
            ~map_contains_key(fields, name), "required", f"{path}.{name}"
        )
    if not schema.get("additionalProperties", True):
        yield violation_if(
            exists(map_keys(fields), lambda name: ~name.isin(*properties)),
            "additionalProperties",
        )
    for name, subschema in properties.items():
        yield find_violations(fields[name], subschema, f"{path}.{name}")
    if "items" in schema:
        items = as_type("array", "array<variant>")
        yield _union_arrays(
            transform(
                items, lambda item: find_violations(item, schema["items"], f"{path}[]")
            )
        )


def _union_arrays(arrays: Column) -> Column:
    return coalesce(
        array_distinct(flatten(array_compact(arrays))), _empty_string_array()
    )


def _empty_string_array() -> Column:
    return array().cast("array<string>")

"""Validate tool call arguments, as parsed by ``exact_json``, against a JSON schema."""

import math
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

from loadline.llm.exact_json import canonical

_TYPES = {
    "null": type(None),
    "boolean": bool,
    "integer": Decimal,
    "number": Decimal,
    "string": str,
    "array": list,
    "object": dict,
}
_BOUNDS = {
    Decimal: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "properties",
    "required",
    "additionalProperties",
    "items",
}
_ANNOTATIONS = {"title", "description", "default", "examples", "format", "$schema"}


def check_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses keywords that ``find_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema).difference(
        _SUPPORTED_KEYWORDS, _ANNOTATIONS, *_BOUNDS.values()
    ):
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    nested = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (*schema.get("properties", {}).values(), *nested):
        check_schema(subschema)


def find_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield an error message for each JSON schema violation in ``value``."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} is not allowed",)
        return
    allowed_types = schema.get("type", list(_TYPES))
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if not any(_matches_type(value, type_name) for type_name in allowed_types):
        yield f"{path} is not of type {' or '.join(allowed_types)}"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} is not a listed value"
    if type(value) in _BOUNDS:
        bounds = map(schema.get, _BOUNDS[type(value)], (-math.inf, math.inf))
        minimum, maximum = (Decimal(str(bound)) for bound in bounds)
        if (
            not minimum
            <= (value if isinstance(value, Decimal) else len(value))
            <= maximum
        ):
            yield f"{path} is out of bounds"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing = (name for name in schema.get("required", ()) if name not in value)
        yield from (f"{path}.{name} is missing" for name in missing)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from find_violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )


def _matches_type(value: Any, type_name: str) -> bool:
    return type(value) is _TYPES[type_name] and (
        type_name != "integer" or value == value.to_integral_value()
    )

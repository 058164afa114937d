"""Lossless parsing and canonical serialization of arbitrarily nested JSON.

The standard decoder is recursive and rounds numbers to doubles. This parser and serializer both use
an explicit stack, and represent every number as a Decimal.
"""

import decimal
import json
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

_SPACE = r"[ \t\n\r]*"
_TOKEN = re.compile(
    _SPACE
    + r'([][{}:,"]|true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|\Z)'
)
_WORDS = {"true": True, "false": False, "null": None}
_CLOSERS = {list: "]", dict: "}"}
_SCALAR, _END = "scalar", ""

# Integers with more trailing zeros than this are written in exponent notation.
_MAX_TRAILING_ZEROS = 21

_encode_json = json.JSONEncoder(ensure_ascii=False).encode


def parse(text: str | None) -> Any:
    """Parse JSON. Raises ValueError on invalid syntax, duplicate keys or unpaired surrogates."""
    tokens = _tokenize(text or "")
    (kind, value), stack = next(tokens), [[]]
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            if (
                not isinstance(key := value, str)
                or key in parent
                or next(tokens)[0] != ":"
            ):
                raise ValueError("A key is missing or repeated")
            kind, value = next(tokens)
        if kind not in (_SCALAR, "[", "{"):
            raise ValueError("A value is missing")
        member = value if kind == _SCALAR else [] if kind == "[" else {}
        if isinstance(parent, dict):
            parent[key] = member
        else:
            parent.append(member)

        is_container, (kind, value) = kind != _SCALAR, next(tokens)
        if is_container:
            stack.append(member)
            if kind != _CLOSERS[type(member)]:
                continue
        while len(stack) > 1 and kind == _CLOSERS[type(stack[-1])]:
            stack.pop()
            kind, value = next(tokens)
        if kind != ("," if len(stack) > 1 else _END):
            raise ValueError("Something follows a value that may not")
        if kind == _END:
            return stack[0][0]
        kind, value = next(tokens)


def canonical(value: Any) -> str:
    """Serialize to compact JSON with sorted keys, minimal escaping and normalized numbers."""
    output, stack = [], [("", value)]
    while stack:
        prefix, *members = stack.pop()
        output.append(prefix)
        for member in members:
            if isinstance(member, dict):
                brackets, items = "{}", [
                    (f"{_encode_json(key)}:", member[key]) for key in sorted(member)
                ]
            elif isinstance(member, list):
                brackets, items = "[]", [("", item) for item in member]
            else:
                output.append(_format_scalar(member))
                continue
            items[1:] = [(f",{key}", item) for key, item in items[1:]]
            stack += [(brackets[1],), *reversed(items), (brackets[0],)]
    return "".join(output)


def _tokenize(text: str) -> Iterator[tuple[str, Any]]:
    pos = 0
    while token_match := _TOKEN.match(text, pos):
        token, pos = token_match[1], token_match.end()
        if token == '"':
            string, pos = json.decoder.scanstring(text, pos)
            string.encode()
            yield _SCALAR, string
        elif token in _WORDS:
            yield _SCALAR, _WORDS[token]
        elif token[-1:].isdigit():
            try:
                yield _SCALAR, Decimal(token)
            except decimal.InvalidOperation as error:
                raise ValueError(f"{token} is beyond every number type") from error
        else:
            yield token, None
    raise ValueError(f"No JSON at character {pos}")


def _format_scalar(value: Any) -> str:
    if value is None or isinstance(value, (bool, str)):
        return _encode_json(value)
    sign, digits, exponent = Decimal(str(value)).as_tuple()
    significant = "".join(map(str, digits)).rstrip("0")
    if not significant:
        return "0"
    exponent += len(digits) - len(significant)
    normalized = Decimal(f"{'-' * sign}{significant}e{exponent}")
    return (
        f"{normalized:f}"
        if 0 <= exponent <= _MAX_TRAILING_ZEROS
        else str(normalized).lower()
    )

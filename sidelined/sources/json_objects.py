"""Strict fallback parser for JSON objects that Spark rejects because of size limits or duplicate keys."""

import json
import re
from collections.abc import Collection

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\][{}]|[^\][{}"]++', re.DOTALL)


def simplify_json_object(body: str | None, keys: Collection[str]) -> str | None:
    """Return flat JSON with the last value for each of ``keys``, or None if ``body`` is not exactly one JSON object.

    Each nested value is validated and replaced with ``[]`` at its closing bracket, so nesting depth is unlimited.
    """
    stack = [[]]
    try:
        for token in _TOKEN_PATTERN.findall(body or ""):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse_tokens(stack.pop())
                stack[-1].append("[]")
        parsed = _parse_tokens(stack[0] + stack[1]) if len(stack) == 2 else None
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return (
        "{"
        + ",".join(
            f'"{key}":{_serialize_value(parsed[key])}' for key in keys if key in parsed
        )
        + "}"
    )


def _parse_tokens(tokens: list[str]) -> object:
    return json.loads("".join(tokens), parse_int=float, parse_constant=_reject_constant)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _serialize_value(value: object) -> str:
    return (
        repr(value).replace("inf", "1e999")
        if isinstance(value, float)
        else json.dumps(value)
    )

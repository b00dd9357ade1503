"""Normalize the rare JSON documents that Spark's parser rejects or rounds into smaller ones it parses exactly."""

import json
import re
from collections.abc import Sequence
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from treeledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def restated(text: Column, keys: Sequence[str]) -> Column:
    """Normalize `text` to a JSON object containing only `keys`, or return null if it is not strict JSON.

    Duplicate keys take their last value. Whole numbers of up to 19 digits become integers; other numbers become null.
    Lone surrogates cannot be stored, so they are replaced with U+FFFD. In array elements they are instead escaped as
    NUL plus the hex code point, so that distinct names stay distinct.
    """

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else _normalize_json(text, keys)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return arrow_udf(normalize_batch, "string")(make_valid_utf8(text))


def _normalize_json(text: str, keys: Sequence[str]) -> str | None:
    try:
        value = _parse_strict(_collapse_nested_json(text))
    except ValueError:
        return None
    fields = value if isinstance(value, dict) else {}
    return json.dumps(
        {key: _sanitize_value(fields[key]) for key in keys if key in fields},
        ensure_ascii=False,
    )


def _parse_strict(text: str):
    return json.loads(
        text,
        parse_int=_parse_whole_number,
        parse_float=_parse_whole_number,
        parse_constant=_reject_constant,
    )


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _parse_whole_number(number: str) -> int | None:
    if not number.lower().partition("e")[0].strip("-0."):
        return 0
    try:
        value = Decimal(number)
    except InvalidOperation:
        return None
    return int(value) if 0 <= value.adjusted() < 19 and value == int(value) else None


def _collapse_nested_json(text: str) -> str:
    """Validate each array or object nested beyond two levels and replace it with `{}` to avoid deep recursion."""
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = "".join(stack.pop())
            if len(stack) > 2:
                _parse_strict(container)
                container = "{}"
            stack[-1].append(container)
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join(stack[0])


def _sanitize_value(value):
    if isinstance(value, list):
        return [
            (
                _LONE_SURROGATE.sub(_escape_surrogate, item)
                if isinstance(item, str)
                else None
            )
            for item in value
        ]
    if isinstance(value, str):
        return _LONE_SURROGATE.sub("�", value)
    return {} if isinstance(value, dict) else value


def _escape_surrogate(surrogate: re.Match) -> str:
    return f"\0{ord(surrogate[0]):x}"

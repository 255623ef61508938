"""Executor-side wrappers around the ``json`` module that preserve number literals and support any nesting depth."""

import json
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from json.scanner import py_make_scanner
from typing import Any

_COMPACT_ENCODER = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))
_MAX_TOKEN_LENGTH = len(r"\ud83d\ude00")


@contextmanager
def unlimited_recursion() -> Iterator[None]:
    """Temporarily lift the recursion limit. Calls between Python functions do not consume the C stack."""
    previous_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(2**31 - 1)
    try:
        yield
    finally:
        sys.setrecursionlimit(previous_limit)


def parse_json_value(
    text: str, start: int = 0, number: Callable[[str], Any] = str.encode
) -> tuple[Any, int]:
    """Return the standard JSON value at ``start`` and its end offset. Raise ``ValueError`` if there is none.

    Numbers are returned as bytes by default, which preserves the literal and distinguishes them from strings.
    """
    decoder = json.JSONDecoder(
        parse_int=number, parse_float=number, parse_constant=_reject_constant
    )
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        decoder.scan_once = py_make_scanner(decoder)
        with unlimited_recursion():
            return decoder.raw_decode(text, start)


def may_be_truncated(error: ValueError) -> bool:
    """Check whether an ``error`` from ``parse_json_value`` could be caused by truncated input alone."""
    if not isinstance(error, json.JSONDecodeError):
        return False
    return (
        error.msg.startswith("Unterminated string")
        or len(error.doc) - error.pos <= _MAX_TOKEN_LENGTH
    )


def parse_json_document(text: str) -> Any:
    """Parse ``text`` as a single JSON value. Return ``None`` if it is invalid or has trailing content."""
    text = text.strip(" \t\r\n")
    try:
        value, end = parse_json_value(text)
    except ValueError:
        return None
    return value if end == len(text) else None


def to_compact_json(value: Any) -> str:
    """Serialize to compact JSON, preserving key order and number literals. Lone surrogates stay escaped."""
    parts, stack = [], [value]
    while stack:
        match item := stack.pop():
            case bytes():
                parts.append(item.decode())
            case list() if item:
                stack += [
                    b"]",
                    *(part for element in reversed(item) for part in (element, b",")),
                ]
                stack[-1] = b"["
            case dict() if item:
                stack += [
                    b"}",
                    *(
                        part
                        for key in reversed(item)
                        for part in (item[key], b":", key, b",")
                    ),
                ]
                stack[-1] = b"{"
            case None:
                parts.append("null")
            case _:
                parts.append(_COMPACT_ENCODER.encode(item))
    return escape_lone_surrogates("".join(parts))


def escape_lone_surrogates(text: str) -> str:
    """Escape lone surrogates, which cannot be encoded as UTF-8."""
    return text.encode(errors="backslashreplace").decode()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")

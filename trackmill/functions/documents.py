"""Serialize built-in Python types to JSON documents."""

import base64
import json
import math
from collections.abc import Iterator
from decimal import Decimal
from typing import Any, NamedTuple

# Shared references are expanded at every occurrence, so a tiny payload can produce more JSON than fits in a row.
MAX_CHARACTERS = 1 << 29

_EXHAUSTED = object()


class Document(NamedTuple):
    """Serialized JSON and its scalar count (strings, numbers, booleans and nulls), or an error message."""

    text: str | None = None
    n_values: int | None = None
    problem: str | None = None


def to_document(value: Any) -> Document:
    """Serialize an arbitrarily nested value to JSON.

    Dicts with only string keys become objects; other dicts become arrays of ``[key, value]`` pairs. Tuples and sets
    become arrays, bytes become Base64 strings, and non-finite floats become null. ``n_values`` excludes object keys.
    """
    text, n_values, span_cache = bytearray(), 0, {}
    stack = [(None, iter([value]), 0, 0)]
    while stack and len(text) <= MAX_CHARACTERS:
        container_id, children, start, n_values_before = stack[-1]
        node = next(children, _EXHAUSTED)
        if node is _EXHAUSTED:
            span_cache[container_id] = (start, len(text), n_values - n_values_before)
            stack.pop()
        elif not isinstance(node, (dict, list, tuple, set, frozenset)):
            text += _serialize_scalar(node).encode()
            n_values += 1
        elif id(node) not in span_cache:
            span_cache[id(node)] = None
            stack.append((id(node), _write_container(node, text), len(text), n_values))
        elif span_cache[id(node)] is None:
            return Document(problem="the object holds itself")
        else:
            start, stop, n_span_values = span_cache[id(node)]
            if len(text) + stop - start > MAX_CHARACTERS:
                break
            text += text[start:stop]
            n_values += n_span_values
    return (
        Document(problem="the document is too large")
        if stack
        else Document(text.decode(), n_values)
    )


def _write_container(container: Any, text: bytearray) -> Iterator[Any]:
    """Append a container's delimiters and object keys to ``text``, yielding each value for the caller to write."""
    is_dict = isinstance(container, dict)
    is_object = is_dict and all(isinstance(key, str) for key in container)
    text += b"{" if is_object else b"["
    for index, entry in enumerate(container.items() if is_dict else container):
        text += b"," if index else b""
        if is_object:
            text += f"{_serialize_scalar(entry[0])}:".encode()
            yield entry[1]
        elif is_dict:
            yield from _write_container(entry, text)
        else:
            yield entry
    text += b"}" if is_object else b"]"


def _serialize_scalar(value: Any) -> str:
    if isinstance(value, (bytes, bytearray, memoryview)):
        return f'"{base64.b64encode(value).decode()}"'
    if isinstance(value, float) and not math.isfinite(value):
        return "null"
    # Use Decimal to bypass Python's digit limit on int-to-string conversion.
    return str(Decimal(value)) if type(value) is int else json.dumps(value)

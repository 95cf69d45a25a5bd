"""Self-describing envelopes: ``{"schema": descriptor, "payload": post}``.

A descriptor is a small JSON tree of fields.  Each field names ``field``,
``type`` and ``optional``; a struct adds ``fields`` and an array adds
``items``.  These helpers run on the driver over a single descriptor (a few
kilobytes); the messages themselves never leave the executors.
"""

from __future__ import annotations

import json

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, ByteType, DataType,
                               DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType)

# Descriptor primitive type names and the Spark types they decode to.
PRIMITIVE_TYPES = {
    "int8": ByteType,
    "int16": ShortType,
    "int32": IntegerType,
    "int64": LongType,
    "float": FloatType,
    "float32": FloatType,
    "float64": DoubleType,
    "double": DoubleType,
    "string": StringType,
    "boolean": BooleanType,
    "bytes": BinaryType,
}


def canonical_json(text: str | None) -> str | None:
    """Compact JSON text with object members sorted by name; None if not JSON."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _node_type(node: dict, path: str) -> DataType:
    kind = node.get("type")
    if kind == "struct":
        return descriptor_to_struct(node, path)
    if kind == "array":
        items = node.get("items")
        if not isinstance(items, dict):
            raise ValueError(f"array field {path or '<root>'} has no item descriptor")
        return ArrayType(_node_type(items, f"{path}[]"), containsNull=True)
    if kind in PRIMITIVE_TYPES:
        return PRIMITIVE_TYPES[kind]()
    raise ValueError(f"field {path or '<root>'} has unsupported type {kind!r}")


def descriptor_to_struct(descriptor: dict, path: str = "") -> StructType:
    """Translate a struct descriptor into a Spark ``StructType``.

    Every field is nullable: a payload field of the wrong JSON type decodes
    as null while the rest of the post is kept.
    """
    fields = []
    for field in descriptor.get("fields") or []:
        name = field.get("field")
        if name is None:
            raise ValueError(f"a field under {path or '<root>'} has no name")
        child = f"{path}.{name}" if path else name
        fields.append(StructField(name, _node_type(field, child), True))
    return StructType(fields)


def descriptor_fields(descriptor: dict) -> list[tuple[int, str, str, bool | None]]:
    """Fields of a descriptor, depth first in declared order.

    Returns ``(position, path, type, optional)`` with positions from 1.  The
    items of an array add a path segment ``[]``, so a hashtag's text is
    ``entities.hashtags[].text``.
    """
    out: list[tuple[int, str, str, bool | None]] = []

    def visit(node: dict, prefix: str) -> None:
        for field in node.get("fields") or []:
            path = f"{prefix}.{field.get('field')}" if prefix else str(field.get("field"))
            optional = field.get("optional")
            out.append((len(out) + 1, path, field.get("type"),
                        optional if isinstance(optional, bool) else None))
            visit_children(field, path)

    def visit_children(field: dict, path: str) -> None:
        kind = field.get("type")
        if kind == "struct":
            visit(field, path)
        elif kind == "array" and isinstance(field.get("items"), dict):
            items = field["items"]
            if items.get("type") == "struct":
                visit(items, f"{path}[]")
            elif items.get("type") == "array":
                visit_children(items, f"{path}[]")

    visit(descriptor, "")
    return out


def declared_fields(text: str) -> list[tuple[str, str]]:
    """The distinct ``(path, type)`` pairs of a descriptor's text; a field without a name or type gives none.

    What lies below a field without a name is left out too, since no path leads there.
    """
    found: dict[tuple[str, str], None] = {}

    def visit(node: dict, prefix: str) -> None:
        children = node.get("fields")
        for field in children if isinstance(children, list) else []:
            if not isinstance(field, dict) or not isinstance(field.get("field"), str):
                continue
            path = prefix + field["field"]
            if isinstance(field.get("type"), str):
                found[path, field["type"]] = None
            while isinstance(field.get("items"), dict):
                field, path = field["items"], path + "[]"
            visit(field, path + ".")

    visit(json.loads(text), "")
    return list(found)

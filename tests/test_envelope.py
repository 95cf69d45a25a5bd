import json

import pytest
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from postlens.functions.envelope import canonical_json, descriptor_fields, descriptor_to_struct

DESCRIPTOR = {
    "type": "struct",
    "fields": [
        {"field": "id", "type": "int64", "optional": False},
        {"field": "user", "type": "struct", "optional": True,
         "fields": [{"field": "location", "type": "string", "optional": True}]},
        {"field": "coordinates", "type": "struct", "fields": [
            {"field": "coordinates", "type": "array", "optional": True,
             "items": {"type": "double", "optional": False}}]},
        {"field": "entities", "type": "struct", "optional": True, "fields": [
            {"field": "hashtags", "type": "array", "optional": True,
             "items": {"type": "struct", "fields": [
                 {"field": "text", "type": "string", "optional": True}]}}]},
    ],
}


def test_canonical_json_sorts_members_and_drops_spaces():
    a = '{"b": 1, "a": [1, {"d": 2, "c": 3}]}'
    b = '{"a":[1,{"c":3,"d":2}],"b":1}'
    assert canonical_json(a) == canonical_json(b) == b
    assert canonical_json("{not json") is None
    assert canonical_json(None) is None


def test_descriptor_to_struct():
    s = descriptor_to_struct(DESCRIPTOR)
    assert s["id"].dataType == LongType()
    assert s["user"].dataType == StructType().add("location", StringType())
    assert s["coordinates"].dataType["coordinates"].dataType == ArrayType(DoubleType())
    tags = s["entities"].dataType["hashtags"].dataType
    assert tags.elementType["text"].dataType == StringType()
    assert all(f.nullable for f in s.fields)


def test_descriptor_fields_depth_first():
    rows = descriptor_fields(DESCRIPTOR)
    assert [r[1] for r in rows] == [
        "id", "user", "user.location", "coordinates", "coordinates.coordinates",
        "entities", "entities.hashtags", "entities.hashtags[].text"]
    assert [r[0] for r in rows] == list(range(1, 9))
    assert rows[0][3] is False and rows[3][3] is None


def test_unsupported_type_names_the_field():
    bad = {"type": "struct", "fields": [{"field": "m", "type": "map", "optional": True}]}
    with pytest.raises(ValueError, match="m"):
        descriptor_to_struct(bad)


def test_round_trip_through_json():
    assert descriptor_to_struct(json.loads(json.dumps(DESCRIPTOR))) == \
        descriptor_to_struct(DESCRIPTOR)

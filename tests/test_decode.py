import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.operators import decode as dec
from postlens.operators import trends as tr

# Made-up messages for the test: an envelope schema and hand-written posts.
SCHEMA = {"type": "struct", "fields": [
    {"field": "id", "type": "int64", "optional": False},
    {"field": "created_at", "type": "string", "optional": True},
    {"field": "text", "type": "string", "optional": True},
    {"field": "lang", "type": "string", "optional": True},
    {"field": "user", "type": "struct", "optional": True, "fields": [
        {"field": "id", "type": "int64", "optional": False},
        {"field": "location", "type": "string", "optional": True}]},
    {"field": "coordinates", "type": "struct", "optional": True, "fields": [
        {"field": "type", "type": "string", "optional": True},
        {"field": "coordinates", "type": "array", "optional": True,
         "items": {"type": "double", "optional": False}}]},
    {"field": "entities", "type": "struct", "optional": True, "fields": [
        {"field": "hashtags", "type": "array", "optional": True,
         "items": {"type": "struct", "fields": [
             {"field": "text", "type": "string", "optional": True}]}}]},
]}
OLD_SCHEMA = {"type": "struct", "fields": [
    {"field": "id", "type": "int64", "optional": False},
    {"field": "created_at", "type": "int64", "optional": True}]}


def envelope(payload, schema=SCHEMA, spaced=False):
    sep = (", ", ": ") if spaced else (",", ":")
    return json.dumps({"schema": schema, "payload": payload}, separators=sep).encode()


def post(i, created, tags=None, location="Oslo", text="a post", lang="en", coords=None, uid=7):
    p = {"id": i, "created_at": created, "text": text, "lang": lang,
         "user": {"id": uid, "location": location}, "coordinates": coords}
    p["entities"] = None if tags is False else {"hashtags": None if tags is None else
                                               [{"text": t} for t in tags]}
    return p


@pytest.fixture(scope="module")
def messages(spark):
    ts = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [
        (0, 0, envelope(post(1, "Mon Jan 01 00:00:00 +0000 2024", ["Spark", "Data"],
                             coords={"type": "Point", "coordinates": [10.5, 59.9]}))),
        (0, 1, envelope(post(2, "2024-01-01T00:04:59.500Z", ["spark", "SPARK", None]),
                        spaced=True)),
        (0, 1, envelope(post(2, "2024-01-01T00:04:59.500Z", ["spark", "SPARK", None]),
                        spaced=True)),                       # stored copy
        (0, 2, envelope(post(3, 1704067500000, ["Data"], location=None))),  # epoch ms number
        (0, 3, envelope(post(4, "1704067620000", []))),      # epoch ms digits, empty tags
        (1, 0, envelope(post(5, "yesterday", None))),        # junk time, null tags
        (1, 1, envelope({"id": "abc", "created_at": "2024-01-01 00:10:00", "text": 42,
                         "entities": {"hashtags": [{"text": "Déjà"}]}})),  # wrong types
        (1, 2, envelope({"id": 9, "created_at": 1704067200000}, schema=OLD_SCHEMA)),
        (1, 3, json.dumps(post(10, "2024-01-01T00:00:00Z")).encode()),   # bare post
        (1, 4, envelope(post(11, "2024-01-01T00:00:00Z"))[:-20]),        # truncated
        (1, 5, None),                                                    # tombstone
        (2, 0, b'{"schema": {}, "payload": \xff\xfe}'),                   # not UTF-8
        (2, 1, b'[1, 2, 3]'),                                             # not an object
        (2, 2, envelope(post(2, "2024-01-01T00:04:59.500Z", ["spark"]))),  # re-sent post
    ]
    data = [(p, o, ts + dt.timedelta(seconds=o), "social-posts", v) for p, o, v in rows]
    return spark.createDataFrame(
        data, "msg_partition int, msg_offset bigint, msg_ts timestamp, msg_topic string, "
              "msg_value binary")


def test_most_common_descriptor_is_chosen(messages):
    census = {r["n_messages"]: r for r in dec.schema_descriptor_census(messages).collect()}
    assert sorted(census) == [1, 7]
    assert census[7]["is_chosen"] and not census[1]["is_chosen"]
    assert census[7]["n_fields"] == 7
    assert census[7]["descriptor"] == json.dumps(SCHEMA, sort_keys=True, separators=(",", ":"))


def test_decode_posts(messages):
    schema = dec.discover_payload_schema(messages)
    posts = {(r.msg_partition, r.msg_offset): r for r in dec.decode_posts(messages, schema).collect()}
    assert set(posts) == {(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (2, 2)}
    p = posts[(0, 0)]
    assert p.created_time == dt.datetime(2024, 1, 1) and p.lon == 10.5 and p.lat == 59.9
    assert p.hashtags == ["Spark", "Data"] and p.location == "Oslo"
    assert posts[(0, 1)].created_time == dt.datetime(2024, 1, 1, 0, 4, 59, 500000)
    assert posts[(0, 1)].hashtags == ["spark", "SPARK", None]
    assert posts[(0, 2)].created_time == dt.datetime(2024, 1, 1, 0, 5)
    assert posts[(0, 2)].location is None
    assert posts[(0, 3)].created_time == dt.datetime(2024, 1, 1, 0, 7)
    assert posts[(1, 0)].created_time is None and posts[(1, 0)].hashtags is None
    wrong = posts[(1, 1)]
    assert wrong.id is None and wrong.text == "42" and wrong.hashtags == ["Déjà"]
    assert wrong.created_time == dt.datetime(2024, 1, 1, 0, 10)
    assert posts[(1, 2)].created_time == dt.datetime(2024, 1, 1)


def test_quarantine_reasons(messages):
    got = {(r.msg_partition, r.msg_offset): r.reason
           for r in dec.quarantine_bad_messages(messages).collect()}
    assert got == {(1, 3): "no_envelope", (1, 4): "malformed", (1, 5): "null",
                   (2, 0): "encoding", (2, 1): "malformed"}


def test_mentions_and_copies(messages):
    mentions = dec.hashtag_mentions(messages).collect()
    keyed = sorted((r.msg_partition, r.msg_offset, r.pos, r.hashtag) for r in mentions)
    assert keyed == [(0, 0, 0, "spark"), (0, 0, 1, "data"), (0, 1, 0, "spark"),
                     (0, 1, 1, "spark"), (0, 1, 2, None), (0, 2, 0, "data"),
                     (1, 1, 0, "déjà"), (2, 2, 0, "spark")]
    dedup = {r.id: r for r in dec.deduplicate_posts(messages).collect()}
    assert dedup[2].n_copies == 2 and (dedup[2].msg_partition, dedup[2].msg_offset) == (0, 1)
    assert dedup[1].n_copies == 1


def test_windows_are_half_open(messages):
    counts = {(r.window_start.time().isoformat(), r.hashtag): r.n
              for r in tr.windowed_hashtag_counts(dec.hashtag_mentions(messages)).collect()}
    # 00:04:59.5 belongs to the windows starting 23:55 and 00:00, 00:05:00 to 00:00 and 00:05.
    assert counts[("23:55:00", "spark")] == 4
    assert counts[("00:00:00", "data")] == 2
    assert counts[("00:05:00", "data")] == 1
    assert ("00:05:00", "spark") not in counts
    assert counts[("00:00:00", None)] == 1


def test_top_hashtags_and_ranks(messages):
    top = [(r["rank"], r.hashtag, r.n) for r in
           tr.top_hashtags(dec.hashtag_mentions(messages)).orderBy("rank").collect()]
    assert top == [(1, "spark", 4), (2, "data", 2), (3, "déjà", 1)]
    ranked = tr.rank_window_trends(tr.windowed_hashtag_counts(dec.hashtag_mentions(messages)))
    first = ranked.where(F.col("window_start") == F.lit(dt.datetime(2024, 1, 1)))
    assert [(r["rank"], r.hashtag) for r in first.orderBy("rank").collect()] == \
        [(1, "spark"), (2, "data"), (3, None)]


def test_republish_keeps_english_posts_with_tracked_word(spark, messages):
    schema = dec.discover_payload_schema(messages)
    out = dec.republish_filtered_posts(messages, schema).collect()
    ids = sorted(r.post_id for r in out)
    assert ids == [1, 2, 2, 3, 4, 5]
    decoded = json.loads(bytes(out[0].value).decode("utf-8"))
    assert decoded["text"] == "a post"
    none = dec.republish_filtered_posts(messages, schema, track=("zebra",)).count()
    assert none == 0


def test_republished_values_match_decoded_posts(spark, messages):
    schema = dec.discover_payload_schema(messages)
    decoded = {}
    for r in dec.decode_posts(messages, schema).collect():
        decoded.setdefault(r.id, []).append(r)
    for row in dec.republish_filtered_posts(messages, schema).collect():
        value = json.loads(bytes(row.value).decode("utf-8"))
        tags = (value.get("entities") or {}).get("hashtags")
        seen = (value.get("id"), value.get("text"), value.get("lang"),
                (value.get("user") or {}).get("location"),
                None if tags is None else [None if t is None else t.get("text") for t in tags])
        assert row.post_id == value.get("id")
        assert seen in [(p.id, p.text, p.lang, p.location, p.hashtags) for p in decoded[row.post_id]]


def test_only_a_single_json_object_decodes(spark):
    from pyspark.sql.types import StructType

    from postlens.operators import decode
    # Made-up values: a sound message, then damaged forms of it.
    good = '{"payload": {"id": 1}}'
    values = [good, f" {good} ", f"{good} junk", f"{good}{good}", f"{good}}}", f"{good},{good}", f"[{good}]", f"{good}]"]
    rows = spark.createDataFrame([(0, k, v.encode()) for k, v in enumerate(values)],
                                 "msg_partition int, msg_offset long, msg_value binary").selectExpr("*", "current_timestamp() msg_ts")
    schema = StructType().add("id", "long")
    assert sorted(r.msg_offset for r in decode.decode_posts(rows, schema).collect()) == [0, 1]
    bad = decode.quarantine_bad_messages(rows, schema).collect()
    assert {(r.msg_offset, r.reason) for r in bad} == {(k, "malformed") for k in range(2, len(values))}


def test_epoch_times_up_to_the_last_timestamp(spark):
    from postlens.functions.times import parse_created_at
    texts = ["1740787239000", "4000000000000000", "9223372036854775", "9223372036854776", "9" * 30, "-1000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_created_at("t").cast("double").alias("seconds")).collect()
    assert [r.seconds and round(r.seconds, 2) for r in rows] == [1740787239.0, 4e12, 9223372036854.78, None, None, -1.0]


@pytest.mark.parametrize("number", ["1.50", "1e3", "12345678901234567890.10", "-0.0", "1E+05", "7", "-12"])
def test_numbers_in_text_fields_keep_their_text(spark, number):
    """Made-up posts whose text, language, place and hashtags are numbers, beside strings that hold numbers and quotes."""
    def value(text):
        return ('{"payload": {"id": 5, "text": %s, "lang":%s ,"user": {"id": "6", "location": "a \\"1.50\\" 2.00 \\\\"}, '
                '"coordinates": {"coordinates": [1.50, -2.5e1]}, "entities": {"hashtags": [{"text": %s}, null, {"text": "3.10"}]}}}'
                % (text, text, text)).encode()

    rows = [(0, 0, dt.datetime(2024, 1, 1), value(number)), (0, 1, dt.datetime(2024, 1, 1), value('"plain"'))]
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_ts timestamp, msg_value binary")
    schema = dec.descriptor_to_struct(SCHEMA)
    got, plain = dec.decode_posts(messages, schema, with_author=True).orderBy("msg_offset").collect()
    assert (got.id, got.text, got.lang, got.hashtags) == (5, number, number, [number, None, "3.10"])
    assert (plain.text, plain.lang, plain.hashtags) == ("plain", "plain", ["plain", None, "3.10"])
    for row in (got, plain):
        assert (row.location, row.lon, row.lat, row.author_id) == ('a "1.50" 2.00 \\', 1.5, -25.0, None)


def test_long_texts_with_many_escapes_keep_their_numbers(spark):
    value = json.dumps({"payload": {"text": '"\\\n' * 50_000 + "1.50", "lang": 0, "id": 1}}).replace('"lang": 0', '"lang": 2.0').encode()
    messages = spark.createDataFrame([(0, 0, dt.datetime(2024, 1, 1), value)],
                                     "msg_partition int, msg_offset long, msg_ts timestamp, msg_value binary")
    row, = dec.decode_posts(messages, dec.descriptor_to_struct(SCHEMA)).collect()
    assert row.lang == "2.0" and row.text == '"\\\n' * 50_000 + "1.50"


def test_message_is_parsed_once_without_copy_removal(spark):
    """Filters on decoded columns must not repeat the parse below themselves."""
    message = {"schema": {"type": "struct", "fields": []},
               "payload": {"id": 1, "text": "made up for this test", "entities": {"hashtags": [{"text": "Tag"}]}}}
    messages = spark.createDataFrame([(0, 1, bytearray(json.dumps(message).encode()))],
                                     "msg_partition int, msg_offset long, msg_value binary")
    schema = StructType.fromDDL("id bigint, text string, entities struct<hashtags: array<struct<text: string>>>")
    mentions = dec.explode_hashtags(dec.decode_posts(messages, schema, dedupe=False))
    plan = mentions._jdf.queryExecution().optimizedPlan().toString()
    # One parse, and one of the same text with its numbers in quotes.
    assert plan.count("from_json") == 2
    assert [row.hashtag for row in mentions.collect()] == ["tag"]


def test_each_message_is_read_three_times_for_its_descriptor(spark):
    """Once each for being one object, for the descriptor and for the member names; descriptors are judged per text."""
    envelope = '{"schema": %s, "payload": null}'
    texts = [envelope % '{"fields": []}', envelope % '{"fields": []}', envelope % '"made up"', envelope % "[1]", '{"payload": {}}']
    messages = spark.createDataFrame([(0, n, dt.datetime(2024, 1, 1), bytearray(text.encode())) for n, text in enumerate(texts)],
                                     "msg_partition int, msg_offset long, msg_ts timestamp, msg_value binary")
    plan = dec.described_messages(messages)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert sum(plan.count(name) for name in ("get_json_object(", "jsonobjectkeys", "json_object_keys(", "lengthofjsonarray")) == 3
    assert [tuple(row) for row in dec.descriptor_counts(messages).collect()] == [('{"fields":[]}', 2, 2)]
    assert [(row.schema_text, row.n_messages) for row in dec.descriptor_spans(messages).collect()] == [('{"fields":[]}', 2)]

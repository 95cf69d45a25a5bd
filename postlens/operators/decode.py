"""Decoding the post topic: descriptors, posts, quarantine, mentions, copies.

Every message is parsed once by Spark's JSON reader with the payload schema
that the envelopes themselves declare.  Messages that give no post are set
aside with a reason instead of failing the job.
"""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import (ArrayType, DataType, StringType, StructField,
                               StructType)

from postlens.functions.envelope import (canonical_json, declared_fields, descriptor_fields,
                                         descriptor_to_struct)
from postlens.functions.text import words_of
from postlens.functions.times import parse_created_at
from postlens.session import ship_package
from postlens.sources.messages import MESSAGE_KEY, distinct_messages


# Most distinct raw descriptor texts canonicalised on the driver.
DRIVER_DESCRIPTOR_LIMIT = 1000


def message_text(value: Column | str = "msg_value") -> Column:
    """Message bytes as a string (no validation)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def computed_once(value: Column) -> Column:
    """``value``, never computed again by filters on what is read from it.

    Spark moves filters below the columns that they use and repeats the
    column's expression there, which for a parsed message means parsing it
    again for every mention.  It leaves them above a column that depends on the task,
    as this one does for Spark: the condition always holds.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def _is_json_object(text: Column) -> Column:
    # JSON functions stop at the end of the first value, so that trailing text
    # would go unseen.  So the text is read as the first item of an array whose
    # second one is the text's hash: any other text before it moves or hides it.
    mark = F.xxhash64(text).cast("string")
    second = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]")
    return F.coalesce(F.ltrim(text, F.lit(" \t\n\r")).startswith("{") & (second == mark), F.lit(False))


@F.pandas_udf(StringType())
def _canonical_json_udf(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_json)


@F.pandas_udf(ArrayType(StructType().add("path", StringType()).add("type", StringType())))
def _declared_fields_udf(descriptors: pd.Series) -> pd.Series:
    return descriptors.map(lambda text: [{"path": p, "type": t} for p, t in declared_fields(text)])


def described_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is UTF-8 JSON with a member ``schema``.

    Adds ``schema_text`` and ``has_payload``, whether the message also carries a payload.
    Whether the member is an object is left to ``with_object_schema``, after texts are grouped.
    """
    text = message_text()
    return (messages
            .where(F.col("msg_value").isNotNull() & F.is_valid_utf8(text) & _is_json_object(text))
            .select(*MESSAGE_KEY, "msg_ts",
                    computed_once(F.get_json_object(text, "$.schema")).alias("schema_text"),
                    computed_once(F.json_object_keys(text)).alias("keys"))
            .where(F.col("schema_text").isNotNull() & F.array_contains("keys", "schema"))
            .withColumn("has_payload", F.array_contains("keys", "payload")).drop("keys"))


def with_object_schema(totals: DataFrame) -> DataFrame:
    """Totals per descriptor text without the texts that are no JSON objects."""
    # Not to be moved below the grouping, where it would read every message's text.
    return totals.where(computed_once(_is_json_object(F.col("schema_text"))))


def descriptor_spans(messages: DataFrame) -> DataFrame:
    """Envelopes per descriptor text and the span of their broker times: small partial totals."""
    return with_object_schema(
        described_messages(messages).where("has_payload").groupBy("schema_text")
        .agg(F.count("*").alias("n_messages"), F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")))


def merge_descriptor_spans(parts: DataFrame) -> DataFrame:
    """Total of partial ``descriptor_spans``, with texts of equal JSON as one ``descriptor``."""
    ship_package(parts.sparkSession)
    sums = [F.sum("n_messages").alias("n_messages"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    texts = parts.groupBy("schema_text").agg(*sums)
    return texts.groupBy(_canonical_json_udf("schema_text").alias("descriptor")).agg(*sums)


def declared_field_register(spans: DataFrame) -> DataFrame:
    """One row per path and type that any descriptor declares, from ``merge_descriptor_spans``.

    ``in_schema`` marks those of the descriptor that most envelopes carry.
    """
    chosen = _pick_descriptor(spans.withColumnRenamed("n_messages", "n_enveloped"))
    fields = spans.select("*", F.explode(_declared_fields_udf("descriptor")).alias("field"))
    return (fields.groupBy("field.path", "field.type")
            .agg(F.sum("n_messages").alias("n_messages"), F.min("first_ts").alias("first_ts"),
                 F.max("last_ts").alias("last_ts"), F.bool_or(F.col("descriptor") == F.lit(chosen)).alias("in_schema")))


def descriptor_counts(messages: DataFrame) -> DataFrame:
    """Messages per distinct schema descriptor.

    Considers messages whose value is valid UTF-8 JSON with an object member
    ``schema``; stored copies count once.  Returns ``descriptor`` (compact
    text, members sorted by name), ``n_messages`` (all such messages) and
    ``n_enveloped`` (those that also carry a ``payload`` member).

    Descriptor texts are long, so copies are counted once by shuffling only
    the message key and a 64-bit hash of the text; the texts themselves are
    reduced map side to one per distinct descriptor before any shuffle.
    """
    base = (described_messages(messages)
            .withColumn("h", F.xxhash64("schema_text"))
            .withColumn("len", F.length("schema_text")))
    # One pass: distinct message keys are counted per descriptor hash (the
    # distinct aggregate shuffles only hashes and keys), while the text is
    # reduced map side to one copy per descriptor and task.
    key = F.struct(*MESSAGE_KEY)
    joined = with_object_schema(
        base.groupBy("h", "len")
        .agg(F.count_distinct(key).alias("n_messages"),
             F.count_distinct(F.when(F.col("has_payload"), key)).alias("n_enveloped"),
             F.min("schema_text").alias("schema_text")))
    # Distinct raw descriptors are normally a handful: their totals are
    # collected once and canonicalised on the driver.  Past
    # DRIVER_DESCRIPTOR_LIMIT (a producer stamping each message with its own
    # descriptor) canonicalising runs as a UDF on the executors instead.
    rows = joined.limit(DRIVER_DESCRIPTOR_LIMIT + 1).collect()
    if len(rows) <= DRIVER_DESCRIPTOR_LIMIT:
        totals: dict = {}
        for r in rows:
            key = canonical_json(r["schema_text"])
            n, e = totals.get(key, (0, 0))
            totals[key] = (n + r["n_messages"], e + r["n_enveloped"])
        return messages.sparkSession.createDataFrame(
            [(k, int(n), int(e)) for k, (n, e) in totals.items()],
            "descriptor string, n_messages bigint, n_enveloped bigint")
    ship_package(messages.sparkSession)
    canon = joined.withColumn("descriptor", _canonical_json_udf("schema_text"))
    return (canon.groupBy("descriptor")
            .agg(F.sum("n_messages").cast("long").alias("n_messages"),
                 F.sum("n_enveloped").cast("long").alias("n_enveloped")))


def _pick_descriptor(counts: DataFrame) -> str | None:
    row = (counts.where(F.col("n_enveloped") > 0)
           .orderBy(F.col("n_enveloped").desc(), F.col("descriptor").asc())
           .select("descriptor").first())
    return row["descriptor"] if row else None


def _most_common_descriptor(counts: DataFrame) -> dict:
    chosen = _pick_descriptor(counts)
    if chosen is None:
        raise ValueError("no message carries an envelope with a schema and a payload")
    return json.loads(chosen)


def most_common_schema(counts: DataFrame) -> StructType:
    """Spark schema of the ``descriptor`` with the largest ``n_enveloped``."""
    return descriptor_to_struct(_most_common_descriptor(counts))


def discover_descriptor(messages: DataFrame) -> dict:
    """The descriptor most envelopes carry (ties to the smaller compact text).

    Only that one descriptor reaches the driver.  Raises if no message is an
    envelope.
    """
    return _most_common_descriptor(descriptor_counts(messages))


def discover_payload_schema(messages: DataFrame) -> StructType:
    """Spark schema of the payload, from the most common envelope descriptor."""
    return descriptor_to_struct(discover_descriptor(messages))


def envelope_schema_fields(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """The chosen descriptor's fields: ``position``, ``path``, ``type``, ``optional``."""
    rows = descriptor_fields(discover_descriptor(messages))
    return spark.createDataFrame(
        rows, "position int, path string, type string, optional boolean")


def schema_descriptor_census(messages: DataFrame) -> DataFrame:
    """Messages per distinct descriptor, its top-level field count, and which one is chosen."""
    counts = descriptor_counts(messages)
    ranked = counts.withColumn(
        "pick_order",
        F.row_number().over(
            # One row per distinct descriptor: a handful, so a global order is cheap.
            Window.orderBy(
                F.when(F.col("n_enveloped") > 0, 0).otherwise(1),
                F.col("n_enveloped").desc(), F.col("descriptor").asc())))
    n_fields = F.coalesce(
        F.json_array_length(F.get_json_object("descriptor", "$.fields")), F.lit(0))
    return ranked.select(
        "descriptor",
        F.col("n_messages").cast("long").alias("n_messages"),
        n_fields.cast("int").alias("n_fields"),
        ((F.col("pick_order") == 1) & (F.col("n_enveloped") > 0)).alias("is_chosen"))


# ---------------------------------------------------------------- decoding

def _field_type(schema: DataType, path: list[str]) -> DataType | None:
    current = schema
    for name in path:
        if not isinstance(current, StructType) or name not in current.fieldNames():
            return None
        current = current[name].dataType
    return current


def _payload_col(schema: StructType, *path: str) -> Column | None:
    if _field_type(schema, list(path)) is None:
        return None
    return F.col("payload." + ".".join(f"`{p}`" for p in path))


def _or_null(col: Column | None, dtype: str) -> Column:
    return col.cast(dtype) if col is not None else F.lit(None).cast(dtype)


#: A text that may have been a JSON number, and the next number outside the strings of a JSON text.
_NUMBER_TEXT = r"^-?[0-9][0-9.]*([eE][+-]?[0-9]+)?$"
_NEXT_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def text_fields(dtype: DataType) -> DataType | None:
    """The part of a JSON type that holds text, or None without any."""
    if isinstance(dtype, StructType):
        fields = [StructField(field.name, kept) for field in dtype if (kept := text_fields(field.dataType)) is not None]
        return StructType(fields) if fields else None
    if isinstance(dtype, ArrayType):
        kept = text_fields(dtype.elementType)
        return None if kept is None else ArrayType(kept)
    return dtype if isinstance(dtype, StringType) else None


def _holds_number_text(value: Column, texts: DataType) -> Column:
    if isinstance(texts, StructType):
        found = [_holds_number_text(value.getField(field.name), field.dataType) for field in texts]
        return reduce(lambda a, b: a | b, found)
    if isinstance(texts, ArrayType):
        return F.coalesce(F.exists(value, lambda x: _holds_number_text(x, texts.elementType)), F.lit(False))
    return F.coalesce(value.rlike(_NUMBER_TEXT), F.lit(False))


def _with_number_text(value: Column, dtype: DataType, quoted: Column, texts: DataType | None) -> Column:
    """``value`` with the texts that may have been numbers taken from ``quoted``."""
    if texts is None:
        return value
    if isinstance(dtype, StructType):
        kept = {field.name: field.dataType for field in texts}
        fields = [_with_number_text(value.getField(field.name), field.dataType, quoted.getField(field.name),
                                    kept[field.name]).alias(field.name)
                  if field.name in kept else value.getField(field.name).alias(field.name) for field in dtype]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.zip_with(value, quoted, lambda x, y: _with_number_text(x, dtype.elementType, y, texts.elementType))
    return F.when(value.rlike(_NUMBER_TEXT), quoted).otherwise(value)


def parse_payload(messages: DataFrame, payload_schema: StructType) -> DataFrame:
    """Add ``payload`` (the typed post, or null) and ``valid_utf8`` to each message.

    A field whose JSON value does not fit its declared type is null and the
    rest of the post is kept; a JSON number read into a text field keeps its
    text.  Malformed JSON, a missing payload or one that is not an object
    give a null payload.

    Spark reads ``1.50`` into text as ``1.5``.  So where a text looks like a
    number, the message is read again with all its numbers in quotes.
    """
    text = message_text()
    envelope = StructType([StructField("payload", payload_schema, True)])
    valid = F.col("msg_value").isNotNull() & F.is_valid_utf8(text)
    parsed = F.from_json(text, envelope, {"mode": "PERMISSIVE"})
    found = messages.select(
        "*",
        valid.alias("valid_utf8"),
        computed_once(F.when(valid & _is_json_object(text), parsed.getField("payload"))).alias("payload"))
    texts = text_fields(payload_schema)
    if texts is None:
        return found
    quoted = F.from_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), StructType([StructField("payload", texts)]))
    found = found.withColumn("quoted", F.when(_holds_number_text(F.col("payload"), texts), quoted.getField("payload")))
    exact = _with_number_text(F.col("payload"), payload_schema, F.col("quoted"), texts)
    exact = F.when(F.col("quoted").isNull(), F.col("payload")).otherwise(exact)
    return found.withColumn("payload", computed_once(exact)).drop("quoted")


def project_post_fields(parsed: DataFrame, payload_schema: StructType,
                        keep: list[str] | None = None, with_author: bool = False) -> DataFrame:
    """Flatten a parsed payload into the post row.

    Columns: ``id``, ``created_time``, ``text``, ``lang``, ``location``,
    ``lon``, ``lat`` and ``hashtags`` (raw tag texts in order, nulls kept;
    null when the post has no hashtag list).  Fields the descriptor does not
    declare come out null.
    """
    s = payload_schema
    created = _payload_col(s, "created_at")
    coords = _payload_col(s, "coordinates", "coordinates")
    tags_type = _field_type(s, ["entities", "hashtags"])
    if isinstance(tags_type, ArrayType) and isinstance(tags_type.elementType, StructType) \
            and "text" in tags_type.elementType.fieldNames():
        hashtags = F.transform(_payload_col(s, "entities", "hashtags"),
                               lambda h: h.getField("text").cast("string"))
    elif isinstance(tags_type, ArrayType):
        hashtags = _payload_col(s, "entities", "hashtags").cast("array<string>")
    else:
        hashtags = F.lit(None).cast("array<string>")
    if coords is not None and isinstance(_field_type(s, ["coordinates", "coordinates"]), ArrayType):
        lon = F.try_element_at(coords, F.lit(1)).cast("double")
        lat = F.try_element_at(coords, F.lit(2)).cast("double")
    else:
        lon = F.lit(None).cast("double")
        lat = F.lit(None).cast("double")
    created_ts = (parse_created_at(created) if created is not None
                  else F.lit(None).cast("timestamp"))
    cols = [F.col(c) for c in (keep or [])] + [
        _or_null(_payload_col(s, "id"), "bigint").alias("id"),
        created_ts.alias("created_time"),
        _or_null(_payload_col(s, "text"), "string").alias("text"),
        _or_null(_payload_col(s, "lang"), "string").alias("lang"),
        _or_null(_payload_col(s, "user", "location"), "string").alias("location"),
        lon.alias("lon"),
        lat.alias("lat"),
        hashtags.alias("hashtags"),
    ]
    if with_author:
        cols.append(_or_null(_payload_col(s, "user", "id"), "bigint").alias("author_id"))
    return parsed.select(*cols)


POST_COLUMNS = ["msg_partition", "msg_offset", "id", "created_time", "text", "lang",
                "location", "lon", "lat", "hashtags"]


def decode_posts(messages: DataFrame, payload_schema: StructType | None = None,
                 keep: list[str] | None = None, dedupe: bool = True,
                 with_author: bool = False) -> DataFrame:
    """One flat post row per message that yields a post.

    The schema comes from the envelopes when not given.  Stored copies of a
    message give one row (``dedupe``); the same post sent at two offsets
    gives two.  ``keep`` names extra message columns to carry along (for
    example ``msg_ts``); ``with_author`` adds the author's ``user.id`` as
    ``author_id``.
    """
    if payload_schema is None:
        payload_schema = discover_payload_schema(messages)
    keep_cols = ["msg_partition", "msg_offset"] + [c for c in (keep or [])
                                                   if c not in ("msg_partition", "msg_offset")]
    parsed = parse_payload(messages, payload_schema)
    # The "yields a post" flag is filtered only after copies are removed:
    # a filter there cannot be pushed below the aggregate, so each message
    # is parsed once instead of once for the filter and once for the fields.
    posts = project_post_fields(parsed.withColumn("__ok", F.col("payload").isNotNull()),
                                payload_schema, keep_cols + ["__ok"], with_author)
    if dedupe:
        posts = distinct_messages(posts)
    return posts.where(F.col("__ok")).drop("__ok")


def quarantine_bad_messages(messages: DataFrame, payload_schema: StructType | None = None,
                            dedupe: bool = True) -> DataFrame:
    """Every message that yields no post, with the first reason that applies.

    Reasons: ``null`` (no value), ``encoding`` (not valid UTF-8),
    ``malformed`` (not a single JSON object) and ``no_envelope`` (no payload
    member, or it is not an object).  ``raw`` keeps the bytes unchanged.
    """
    if payload_schema is None:
        payload_schema = discover_payload_schema(messages)
    parsed = parse_payload(messages, payload_schema).where(F.col("payload").isNull())
    text = message_text()
    reason = (F.when(F.col("msg_value").isNull(), "null")
              .when(~F.col("valid_utf8"), "encoding")
              .when(~_is_json_object(text), "malformed")
              .otherwise("no_envelope"))
    bad = parsed.select("msg_partition", "msg_offset", "msg_ts", reason.alias("reason"),
                        F.col("msg_value").alias("raw"))
    return distinct_messages(bad) if dedupe else bad


def recover_bare_posts(quarantined: DataFrame, payload_schema: StructType) -> DataFrame:
    """Posts among the set-aside messages whose producer sent them without an envelope.

    The whole object is read as the payload.  Only posts with an id count as
    recovered; objects with a ``payload`` member are broken envelopes, not posts.
    """
    text = message_text("raw")
    bare = quarantined.where((F.col("reason") == "no_envelope") & ~F.array_contains(F.json_object_keys(text), "payload"))
    wrapped = F.encode(F.concat(F.lit('{"payload":'), text, F.lit("}")), "UTF-8")
    messages = bare.select("msg_partition", "msg_offset", "msg_ts", wrapped.alias("msg_value"))
    return decode_posts(messages, payload_schema).where(F.col("id").isNotNull())


def explode_hashtags(posts: DataFrame, keep: list[str] | None = None,
                     carry: list[str] | None = None) -> DataFrame:
    """One row per hashtag occurrence, lower-cased by Unicode rules.

    ``pos`` counts from 0 within the post; repeats in a post are kept; a null
    or empty list gives no row; a null entry stays null.  ``carry`` names
    further post columns to keep after ``created_time``.
    """
    keep = keep if keep is not None else ["msg_partition", "msg_offset"]
    carry = carry or []
    return (posts
            .select(*keep, "id", "created_time", *carry,
                    F.posexplode("hashtags").alias("pos", "tag"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), "id",
                    F.lower("tag").alias("hashtag"), "created_time", *carry))


def hashtag_mentions(messages: DataFrame, payload_schema: StructType | None = None) -> DataFrame:
    """Mentions of the topic: ``msg_partition, msg_offset, pos, id, hashtag, created_time``."""
    posts = decode_posts(messages, payload_schema)
    return explode_hashtags(posts)


def deduplicate_posts(messages: DataFrame, payload_schema: StructType | None = None) -> DataFrame:
    """One row per post id: the earliest delivery and how many deliveries there were.

    The earliest delivery is the smallest ``(msg_ts, msg_partition,
    msg_offset)``, found with a ``min`` over a struct, which aggregates map
    side, so a post sent many times never gathers in one task.
    """
    posts = decode_posts(messages, payload_schema, keep=["msg_ts"]).where(F.col("id").isNotNull())
    first = F.min(F.struct("msg_ts", "msg_partition", "msg_offset"))
    return (posts.groupBy("id")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("n_copies"))
            .select("id",
                    F.col("first.msg_partition").alias("msg_partition"),
                    F.col("first.msg_offset").alias("msg_offset"),
                    F.col("first.msg_ts").alias("msg_ts"),
                    F.col("n_copies").cast("long").alias("n_copies")))


def to_post_json(posts_payload: Column) -> Column:
    """A payload struct as UTF-8 JSON bytes, for publishing to a topic."""
    return F.encode(F.to_json(posts_payload), "UTF-8")


def filter_posts(df: DataFrame, track: list[str], languages: list[str],
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Posts in a listed language whose text contains all words of a tracked phrase.

    Words are as in ``words_of``.  Posts with null text or language are
    dropped.  For long lists of phrases see ``match_phrases``.
    """
    phrases = [words_of(F.lit(phrase)) for phrase in track]
    held = [(F.size(phrase) > 0) & (F.size(F.array_except(phrase, words_of(text_col))) == 0) for phrase in phrases]
    return df.where(F.col(lang_col).isin(languages) & F.col(text_col).isNotNull()
                    & reduce(lambda a, b: a | b, held, F.lit(False)))


def republish_filtered_posts(messages: DataFrame, payload_schema: StructType | None = None,
                             track: tuple[str, ...] = ("a",),
                             languages: tuple[str, ...] = ("en",)) -> DataFrame:
    """Kept posts as unkeyed JSON messages: ``post_id`` and ``value`` bytes.

    The value holds the payload's fields as the descriptor reads them, with
    hashtag text as received.
    """
    if payload_schema is None:
        payload_schema = discover_payload_schema(messages)
    parsed = parse_payload(messages, payload_schema).where(F.col("payload").isNotNull())
    text = _or_null(_payload_col(payload_schema, "text"), "string")
    lang = _or_null(_payload_col(payload_schema, "lang"), "string")
    flat = distinct_messages(parsed.select(
        "msg_partition", "msg_offset", "payload",
        _or_null(_payload_col(payload_schema, "id"), "bigint").alias("post_id"),
        text.alias("text"), lang.alias("lang")))
    kept = filter_posts(flat, list(track), list(languages))
    return kept.select("post_id", to_post_json(F.col("payload")).alias("value"))

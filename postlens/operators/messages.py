"""Post messages: JSON payloads on the post stream.

Decoding is strict and built from Spark's JSON functions only.  The payload
must be valid UTF-8 holding exactly one JSON object: it is parsed once,
inside a two-element array whose second element is a fixed marker object, so
truncated payloads, trailing text, several values, ``null``, arrays and
scalars all fail to produce ``[<object>, marker]`` and are rejected as
``malformed_json``.  The
object must carry a non-null ``id`` (key names are case-sensitive), else
``missing_id``.  Scalars become their JSON text (a number as it is written,
``1.10`` or ``1e3``) and nested values their JSON text; other keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import schemas

# Marker object closing the wrapping array; a payload that parses as exactly
# one value before it is a single JSON value.
END_KEY = "postlens_end_of_payload"
# JSON as the standard has it: no single quotes, NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
POST_FIELDS = "id string, title string, selftext string"


def payload_text(value: Column) -> Column:
    """The payload as a string, or null when it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _parse(text: Column) -> Column:
    """The payload's object as ``struct(id, title, selftext)``, parsed once;
    null unless the payload is exactly one JSON object."""
    schema = f"array<struct<{POST_FIELDS.replace(' string', ':string')},{END_KEY}:string>>"
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_KEY}":1}}]')), schema, STRICT)
    first = F.get(wrapped, 0)
    ok = (F.size(wrapped) == 2) & (F.get(wrapped, 1)[END_KEY] == "1") & first.isNotNull()
    return F.when(F.coalesce(ok, F.lit(False)), first)


def _as_written(text: Column, key: str, value: Column) -> Column:
    """``value`` of ``key``, with a number's own digits instead of the parser's.

    Quotes inside strings are escaped, so a quoted key before a colon and a
    digit is a key; of several, nested ones included, the last with the same
    number counts.
    """
    written = F.regexp_extract_all(text, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    same = F.filter(written, lambda w: w.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike("^-?[0-9][0-9.eE+-]*$"), F.coalesce(F.get(same, F.size(same) - 1), value)).otherwise(value)


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``id, title, selftext, error`` and ``payload`` to each message row.

    ``error`` is null for a valid message; rejected rows have null post
    fields and keep the raw bytes in ``payload``.
    """
    text = payload_text(F.col(value))
    d = messages.withColumn("_text", text).withColumn("_post", _parse(F.col("_text")))
    err = F.when(F.col("_text").isNull(), F.lit(schemas.INVALID_UTF8)) \
        .when(F.col("_post").isNull(), F.lit(schemas.MALFORMED_JSON)) \
        .when(F.col("_post.id").isNull(), F.lit(schemas.MISSING_ID))
    d = d.withColumn("error", err)
    ok = F.col("error").isNull()
    out = d.withColumn("id", F.when(ok, _as_written(F.col("_text"), "id", F.col("_post.id")))) \
        .withColumn("title", F.when(ok, _as_written(F.col("_text"), "title", F.col("_post.title")))) \
        .withColumn("selftext", F.when(ok, _as_written(F.col("_text"), "selftext", F.col("_post.selftext")))) \
        .withColumn("payload", F.when(~ok, F.col(value).cast("binary")))
    return out.drop("_text", "_post")


def encode_value(id_col="id", title="title", selftext="selftext") -> Column:
    """JSON object text with keys id, title and selftext; null fields are left out."""
    return F.to_json(F.struct(F.col(id_col).alias("id"), F.col(title).alias("title"),
                              F.col(selftext).alias("selftext")))


def encode_messages(posts: DataFrame) -> DataFrame:
    """Adds ``value``, the UTF-8 JSON payload of each post row."""
    return posts.withColumn("value", encode_value())

"""Fixed schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
])

# Wide post row of the month-sharded post table.
POSTS_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("community", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("ups", T.LongType()),
    T.StructField("over_18", T.BooleanType()),
])

MESSAGES_TABLE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

SCORED_IDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("run", T.StringType()),
])

PRIOR_REJECTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("rejected_at", T.TimestampType()),
])

RATINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("rater", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("valence", T.IntegerType()),
])

TERMS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("term", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("prior", T.DoubleType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

# One entity of an annotation.  Note the field order: magnitude before score
# inside an entity, score before magnitude at the top level.
ENTITY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("salience", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("wikipedia", T.StringType()),
    T.StructField("mid", T.StringType()),
])

ANNOTATION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("entity", T.ArrayType(ENTITY)),
])

MEASURES = T.StructType([
    T.StructField("salience", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])

REPORT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("entity_metadata", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    T.StructField("entity_measures", T.MapType(T.StringType(), MEASURES)),
    T.StructField("report", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

# Reasons a row is rejected.
INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
MISSING_ID = "missing_id"
EMPTY_BODY = "empty_body"
UNSUPPORTED_LANGUAGE = "unsupported_language"
MODEL_ERROR = "model_error"

TABLE_SCHEMAS = {
    "posts": POSTS_TABLE,
    "post_messages": MESSAGES_TABLE,
    "scored_ids": SCORED_IDS,
    "prior_rejects": PRIOR_REJECTS,
    "post_ratings": RATINGS,
    "lexicon": LEXICON,
    "negators": TERMS,
    "stopwords": TERMS,
    "gazetteer": GAZETTEER,
}

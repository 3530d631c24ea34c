"""Small hand-built lookup tables and posts used by several tests.

All text here is made up for the tests.
"""

from __future__ import annotations

LEXICON = [("en", "happy", 3), ("en", "great", 3), ("en", "good", 2), ("en", "bad", -2),
           ("en", "terrible", -3)]
NEGATORS = [("en", "not")]
GAZETTEER = [
    ("acme", "Acme", 1.0, {"wikipedia_url": "https://kb.example.org/wiki/Acme", "mid": "/m/acme"}),
    ("globex labs", "Globex Labs", 1.0, {"mid": "/m/globex_labs"}),
    ("globex", "Globex", 1.0, {}),
]
# (id, title, selftext, score, magnitude); None score means the post is rejected.
WORKED_POSTS = [
    ("p1", "title_p1", "selftext happy p1", 0.612372, 0.612372),
    ("p2", "Acme is great", "Acme support is not good. Globex Labs is terrible!", -0.15294367, 1.683575),
    ("p3", None, "bad", -0.458831, 0.458831),
    ("p4", "Weekly thread", "", 0.0, 0.0),
    ("p5", "Good and bad", "I don't feel happy", -0.306186, 0.612372),
    ("p6", None, None, None, None),
]

LEXICON_SCHEMA = "lang string, term string, valence int"
TERMS_SCHEMA = "lang string, term string"
GAZETTEER_SCHEMA = "alias string, name string, prior double, metadata map<string,string>"
POST_SCHEMA = "id string, title string, selftext string"


def lookups(spark):
    return (spark.createDataFrame(LEXICON, LEXICON_SCHEMA),
            spark.createDataFrame(NEGATORS, TERMS_SCHEMA),
            spark.createDataFrame(GAZETTEER, GAZETTEER_SCHEMA))


def worked_posts(spark):
    return spark.createDataFrame([p[:3] for p in WORKED_POSTS], POST_SCHEMA)

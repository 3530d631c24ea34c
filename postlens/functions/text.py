"""Text expressions: the body to analyse, sentences and tokens.

All of them are built-in Spark expressions (Java regular expressions and
higher-order array functions), so they run inside whole-stage code
generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"
HAS_WORD = r"[\p{L}\p{N}]"
# Sentences end at runs of full stops, question marks, exclamation marks and newlines.
SENTENCE_BREAK = r"[.!?\n]+"
# The contraction n't (straight or curly apostrophe, any case) is read as " not".
NOT_CONTRACTION = r"[nN]['’][tT]"
# Separator between title and body.
BODY_SEPARATOR = "\n\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_body(title="title", selftext="selftext") -> Column:
    """Title and selftext joined by a blank line; a null part is skipped with
    its separator, and the body is null only when both parts are null."""
    t, s = _col(title), _col(selftext)
    return F.when(t.isNull() & s.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws(BODY_SEPARATOR, t, s))


def has_text(body="body") -> Column:
    """True when the body holds at least one letter or digit (never null)."""
    return F.coalesce(_col(body).rlike(HAS_WORD), F.lit(False))


def split_sentences(body="body") -> Column:
    """Sentences of the body that hold a token, in text order (array<string>)."""
    expanded = F.regexp_replace(_col(body), NOT_CONTRACTION, " not")
    pieces = F.split(expanded, SENTENCE_BREAK)
    return F.filter(pieces, lambda s: s.rlike(HAS_WORD))


def raw_tokens(text="text") -> Column:
    """Tokens of a text with their case kept (array<string>)."""
    return F.regexp_extract_all(_col(text), F.lit(WORD), 0)


def tokens(text="text") -> Column:
    """Lower-cased tokens of a text (array<string>)."""
    return F.transform(raw_tokens(text), lambda t: F.lower(t))


def content_key(*cols) -> Column:
    """A 256-bit digest of the given columns, used to key per-post work.

    Equal inputs give equal keys, so repeated rows meet in one aggregation
    group; the digest is wide enough that distinct inputs never collide in
    practice, even over trillions of rows.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0001")) for c in cols]
    return F.unhex(F.sha2(F.concat_ws("\u0000", *parts), 256))

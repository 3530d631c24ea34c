"""Entity names that posts misspell by one character.

One edit leaves one half of a name as it was: its front half still opens the
written text, or its back half still ends it.  The gazetteer's names are
therefore indexed by both halves, a run of one to three tokens looks up the
halves it could have, and the edit distance is computed for the few pairs that
share one.  The runs meet the index where the text is read; only sentences with
a find are shuffled.

Most runs need no look-up.  Single tokens are compared once for each distinct
token, not for each place where it stands.  Of a longer run, one edit leaves the
first token or the last one whole, with the space beside it, unless it is the
space between two tokens that changes.  So a longer run counts only if its first
token opens a name or its last one closes a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.entities import MAX_ALIAS_TOKENS, unnested
from postlens.operators.lookups import alias_table, bounded_broadcast
from postlens.operators.sentiment import token_rows
from postlens.session import checkpointed


def _halves(text: Column, length: Column) -> list[Column]:
    """Keys of the front and the back half that a name of ``length`` characters shares with ``text``."""
    front = F.floor(length / 2).cast("int")
    return [F.xxhash64(F.lit("front"), length, F.left(text, front)),
            F.xxhash64(F.lit("back"), length, F.right(text, length - front))]


def _alias_index(gazetteer: DataFrame, min_length: int) -> DataFrame:
    """Names by themselves and, from ``min_length`` characters on, by their halves."""
    alias = F.col("alias")
    keys = F.when(F.length(alias) >= min_length, F.array(F.xxhash64(alias), *_halves(alias, F.length(alias)))) \
        .otherwise(F.array(F.xxhash64(alias)))
    return bounded_broadcast(alias_table(gazetteer).select("alias", F.explode(keys).alias("key")))


def _name_ends(gazetteer: DataFrame, min_length: int) -> DataFrame:
    """``term, role`` of the terms that a run of several tokens near a name can begin or end with.

    These are the first and the last word of names (``opens``, ``closes``).
    Where an edit turns a name into two tokens, one of them is at least half of
    the name (``front``, ``back``).
    """
    alias, n = F.col("alias"), F.length("alias")
    none = F.array().cast("array<string>")
    word = lambda at: F.when(F.contains(alias, F.lit(" ")), F.array(F.substring_index(alias, " ", at))).otherwise(none)
    parts = lambda cut: F.when((n >= min_length) & (n >= 2), F.transform(
        F.sequence(F.greatest(F.floor(n / 2).cast("int"), F.lit(1)), n - 1), lambda k: cut(alias, k))).otherwise(none)
    names = alias_table(gazetteer).select("alias")
    roles = {"opens": word(1), "closes": word(-1), "front": parts(F.left), "back": parts(F.right)}
    each = F.array(*[F.struct(F.lit(role).alias("role"), terms.alias("terms")) for role, terms in roles.items()])
    return names.select(F.inline(each)).select(F.explode("terms").alias("term"), "role")


def _runs(toks: DataFrame, roles: DataFrame) -> DataFrame:
    """``id, sentence, pos, n, text`` of the runs that can be near a name, some of them twice."""
    pos, size = F.col("pos"), F.size("toks")
    run = lambda start, n: F.struct(start.alias("pos"), n.alias("n"), F.array_join(F.slice("toks", start + 1, n), " ").alias("text"))
    lengths = lambda room: F.sequence(F.lit(2), F.least(F.lit(MAX_ALIAS_TOKENS), room))
    runs = F.when(F.col("role") == "alone", F.array(run(pos, F.lit(1)))) \
        .when((F.col("role") == "opens") & (size - pos >= 2), F.transform(lengths(size - pos), lambda n: run(pos, n))) \
        .when((F.col("role") == "closes") & (pos >= 1), F.transform(lengths(pos + 1), lambda n: run(pos - n + 1, n))) \
        .when((F.col("role") == "front") & (size - pos >= 2), F.array(run(pos, F.lit(2)))) \
        .when((F.col("role") == "back") & (pos >= 1), F.array(run(pos - 1, F.lit(2))))
    return toks.join(roles, "term").select("id", "sentence", F.explode(runs).alias("run")).select("id", "sentence", "run.*")


def _near(texts: DataFrame, index: DataFrame, text: str, min_length: int) -> DataFrame:
    """Rows of ``texts`` with each ``alias`` that equals ``text`` or is one edit away from it.

    A pair may come more than once, by each half that it shares.
    """
    t = F.col(text)
    n = F.length(t)
    halves = [key for by in (-1, 0, 1) for key in _halves(t, n + by)]
    keys = F.when(n >= min_length - 1, F.array(F.xxhash64(t), *halves)).otherwise(F.array(F.xxhash64(t)))
    pairs = texts.withColumn("key", F.explode(keys)).join(index, "key")
    long_enough = F.length("alias") >= min_length
    found = pairs.where((F.col("alias") == t) | (long_enough & (F.levenshtein(t, "alias") == 1)))
    return found.select(*texts.columns, "alias")


def _overlap(x: Column, y: Column) -> Column:
    return (x["pos"] < y["pos"] + y["n"]) & (y["pos"] < x["pos"] + x["n"])


def _apart(runs: Column) -> Column:
    """Of overlapping runs the longest stays, then the earliest."""
    order = F.array_sort(F.transform(runs, lambda x: F.struct((-x["n"]).alias("by"), x["pos"].alias("pos"), x["n"].alias("n"), x["text"].alias("text"))))
    none = F.filter(order, lambda x: F.lit(False))
    return F.aggregate(order, none, lambda kept, x: F.when(F.exists(kept, lambda y: _overlap(x, y)), kept).otherwise(F.array_append(kept, x)))


def misspelt_entities(docs: DataFrame, gazetteer: DataFrame, min_length: int = 5) -> DataFrame:
    """Spellings one character away from a gazetteer name, with the name they stand for.

    ``docs`` has ``id``, ``lang`` and ``body``.  A spelling is a run of one to
    three tokens that is no name itself, touches no mention, and becomes a name
    of at least ``min_length`` characters when one character is inserted,
    deleted or replaced.  It means the fitting name of highest prior.  A
    spelling in as many posts as the name it resembles is a word of its own
    and is left out.
    """
    index = _alias_index(gazetteer, min_length)
    tok = token_rows(docs.select("id", "lang", "body"), ["id"])
    alone = _near(tok.select("term").distinct(), index, "term", min_length).select("term", F.lit("alone").alias("role"))
    roles = checkpointed(alone.unionByName(_name_ends(gazetteer, min_length)).distinct())
    runs = _runs(tok, bounded_broadcast(roles))
    found = _near(runs, index, "text", min_length)

    run = F.struct("pos", "n", "text")
    named = F.col("alias") == F.col("text")
    sentences = found.groupBy("id", "sentence").agg(F.collect_set(F.when(named, run)).alias("names"),
                                                    F.collect_set(F.when(~named, run)).alias("near"))
    mentions = unnested(F.col("names"))
    free = F.filter("near", lambda x: ~F.exists(mentions, lambda y: _overlap(x, y)) & ~F.array_contains("names", x))
    texts = F.concat(F.transform(mentions, lambda x: F.struct(x["text"].alias("text"), F.lit(False).alias("misspelt"))),
                     F.transform(_apart(free), lambda x: F.struct(x["text"].alias("text"), F.lit(True).alias("misspelt"))))
    per_post = sentences.select("id", F.explode(texts).alias("t")).groupBy("id", "t").agg(F.count(F.lit(1)).alias("n"))
    counts = checkpointed(per_post.groupBy("t.text", "t.misspelt").agg(F.count(F.lit(1)).alias("posts"), F.sum("n").alias("occurrences")))

    spellings = counts.where("misspelt").select(F.col("text").alias("spelling"), "posts", "occurrences")
    rows = gazetteer.where(F.col("name").isNotNull()).select(F.lower("alias").alias("alias"), "name", F.coalesce("prior", F.lit(0.0)).alias("prior"))
    meant = _near(spellings, index, "spelling", min_length).distinct().join(rows, "alias") \
        .groupBy("spelling", "posts", "occurrences").agg(F.min(F.struct((-F.col("prior")).alias("by"), "name", "alias")).alias("m"))
    written = counts.where(~F.col("misspelt")).select(F.col("text").alias("alias"), F.col("posts").alias("as_written"))
    out = meant.select("spelling", F.col("m.alias").alias("alias"), F.col("m.name").alias("name"), "posts", "occurrences")
    return out.join(written, "alias").where(F.col("posts") < F.col("as_written")) \
        .select("spelling", "alias", "name", "posts", "occurrences")

"""A hierarchical Pitman-Yor language model, trained and applied by Spark jobs.

Words are drawn from restaurants, one for every context: the word before, or
the beginning of the text.  All context restaurants share one parent, whose own
base is uniform over the training vocabulary and one unknown word.

The tables that the customers of a word open are sampled by Gibbs sweeps over
all pairs of words; a pair seen once always has one table.  In a sweep, the
tables of a pair depend on the others only through the tables of its context and
those of its word in the parent, as the sweep before left them, so Spark joins
these to the pairs, and all pairs are drawn at once.  Numbers of tables are
averaged over the sweeps after a burn-in.  Every random number is a hash of the
pair and the sweep, so a sweep can be repeated anywhere with the same result.

A trained model lists what each word and each pair adds to the log probability
of a text.  Every word of a text, and its end, is once a word and once a
context, so what a word adds in both roles is one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType

from postlens.llm.tables import scratch, stored
from postlens.llm.words import mix, text_chunks, words

SWEEPS, BURN_IN = 5, 2
STRENGTH = 1.0
HEAD = 1 << 20  # commonest words and pairs, which are broadcast; the others are joined
SLOTS = 21  # bits of a key that name its place among the broadcast ones
SHARES = 4  # shares of the keys that are joined one after the other, which keeps temporary files small
SMALL = 32  # customers of one word up to which the tables are drawn from exact weights
BLOCK = 1 << 22  # words whose pairs are counted together before they are shuffled
END = np.uint64(0xE4D0F7E87000) << np.uint64(4)
_ONE = np.uint64(1)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every word and of one end per row; keys of words are even, those of pairs odd."""
    row, h = words(data, offsets)
    n = len(offsets) - 1
    per_row = np.bincount(row, minlength=n)
    ends = np.cumsum(per_row + 1) - 1
    out = np.full(len(h) + n, END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = h & ~_ONE
    return np.repeat(np.arange(n), per_row + 1), out


def contexts(word: np.ndarray) -> np.ndarray:
    """The word before each one.  A text begins after an end, that of the text before it or one of its own."""
    return np.concatenate([[END], word[:-1]]) if len(word) else word


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (word ^ (context << _ONE | context >> np.uint64(63))) | _ONE


def _pair_key() -> Column:
    """``pair_keys`` of the columns ``context`` and ``word``."""
    turned = F.shiftleft("context", 1).bitwiseOR(F.shiftrightunsigned("context", 63))
    return F.col("word").bitwiseXOR(turned).bitwiseOR(F.lit(1))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs of every ``BLOCK`` words, ordered by context."""
    held, size = [], 0

    def counts() -> pa.RecordBatch:
        word = np.concatenate([np.zeros(0, np.uint64), *held])
        context = contexts(word)
        half = np.uint64(32)
        order = np.argsort(context >> half << half | word >> half)
        context, word = context[order], word[order]
        first = np.ones(len(word), bool)
        first[1:] = (context[1:] != context[:-1]) | (word[1:] != word[:-1])
        at = np.flatnonzero(first)
        n = np.diff(np.append(at, len(word)))
        return pa.RecordBatch.from_arrays([pa.array(context[at].view(np.int64)), pa.array(word[at].view(np.int64)), pa.array(n)], names=["context", "word", "n"])

    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            held.append(tokens(data, offsets)[1])
            size += len(held[-1])
            if size > BLOCK:
                yield counts()
                held, size = [], 0
    yield counts()


@lru_cache(maxsize=8)
def _weights(discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: ways to seat n customers at t tables."""
    out = np.full((SMALL + 1, SMALL + 1), -np.inf)
    out[0, 0] = 0
    for n in range(SMALL):
        for t in range(n + 2):
            stay = out[n, t] + np.log(n - discount * t) if 0 < t <= n else -np.inf
            out[n + 1, t] = np.logaddexp(stay, out[n, t - 1] if t else -np.inf)
    return out


def _uniform(word: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(word + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


def draw_tables(n: np.ndarray, pull: np.ndarray, discount: float, word: np.ndarray, salt: int) -> np.ndarray:
    """Samples how many tables ``n`` customers of a word share, given the weight ``pull`` of one more table.

    The probability of t tables is proportional to the generalised Stirling
    number of (n, t) times ``pull`` to the power t.  Large n use the normal
    approximation at the saddle point of the generating function.
    """
    out = np.minimum(n, 1)
    u = _uniform(word, salt)
    table = _weights(discount)
    for lo, hi in ((1, 2), (2, 4), (4, 12), (12, SMALL)):
        at = np.flatnonzero((n > lo) & (n <= hi))
        if len(at):
            logs = table[n[at], 1:hi + 1] + np.log(pull[at])[:, None] * np.arange(1, hi + 1)
            p = np.cumsum(np.exp(logs - logs.max(axis=1, keepdims=True)), axis=1)
            out[at] = 1 + (p < u[at, None] * p[:, -1:]).sum(axis=1)
    at = np.flatnonzero(n > SMALL)
    if len(at):
        a, q, m = discount, pull[at], n[at].astype(float)
        lo, hi = np.full(len(at), -60.0), np.zeros(len(at))
        for _ in range(50):  # y = log(1 - x), where q x (1 - x)^(a - 1) = n
            y = (lo + hi) / 2
            many = np.log(q) + np.log(-np.expm1(y)) + (a - 1) * y > np.log(m)
            lo, hi = np.where(many, y, lo), np.where(many, hi, y)
        x = -np.expm1(hi)
        mean = q * -np.expm1(a * hi) / a
        square = m * (1 + (1 - a) * x * np.exp(-hi))
        spread = np.sqrt(np.maximum(mean - m**2 / square, 0))
        normal = np.sqrt(-2 * np.log(u[at])) * np.cos(2 * np.pi * _uniform(word[at], salt + 7919))
        out[at] = np.clip(np.rint(mean + spread * normal), 1, n[at]).astype(np.int64)
    return out


def _discount(once: int, twice: int) -> float:
    return float(np.clip((once + 1) / (once + 2 * twice + 2), 0.05, 0.95))


@dataclass
class Root:
    """Numbers of the parent restaurant, and the discounts of both levels."""

    discount: float
    pair_discount: float
    vocabulary: int
    customers: float
    tables: float

    def new(self) -> float:
        """Weight of a word's first table in the parent."""
        return (STRENGTH + self.discount * self.tables) / (self.vocabulary + 1)

    def probability(self, customers, tables):
        """Probability of a word with these customers and tables in the parent."""
        return (customers - self.discount * tables + self.new()) / (STRENGTH + self.customers)


def _seated(root: Root, sweep: int):
    """Draws the tables of every pair anew."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, t, total, outside, inside, top = (batch.column(c).to_numpy().astype(np.int64) for c in ("n", "t", "total", "outside", "inside", "top"))
            key = pair_keys(*(batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word")))
            others = inside - t
            pull = (STRENGTH + root.pair_discount * (outside - t)) * root.probability(others, np.minimum(top, others))
            t = draw_tables(n, pull, root.pair_discount, key, 2 * sweep)
            total = total + t * (sweep >= BURN_IN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("context"), batch.column("word"), batch.column("n"), pa.array(t), pa.array(total)], names=["context", "word", "n", "t", "total"])
    return run


def _topped(root: Root, sweep: int):
    """Draws the tables of every word in the parent anew."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").to_numpy().view(np.uint64)
            inside = batch.column("inside").to_numpy().astype(np.int64)
            top = draw_tables(inside, np.full(len(word), root.new()), root.discount, word, 2 * sweep + 1)
            yield batch.set_column(batch.schema.get_field_index("top"), "top", pa.array(top))
    return run


@dataclass
class LanguageModel:
    """A trained model.

    ``words`` has for each word its count, ``logs``, the log10 probability of the
    word in the parent, and ``fresh``, the log10 share that the parent has in
    what follows the word.  ``pairs`` has for each pair seen its count and
    ``gain``, what it adds to the sum of both.
    """

    words: DataFrame
    pairs: DataFrame
    unknown: float
    n_tokens: int
    vocabulary: int

    def entries(self) -> DataFrame:
        """Keys of words and pairs with their counts and what each adds to the score of a text."""
        single = self.words.select(F.col("word").alias("key"), "n", (F.col("logs") + F.col("fresh")).alias("log"))
        return single.unionAll(self.pairs.select("key", "n", F.col("gain").cast("double").alias("log")))


def _share(key: str, share: int) -> Column:
    """Whether a key belongs to one of ``SHARES`` equal ranges."""
    step = 2**64 // SHARES
    return F.col(key).between(share * step - 2**63, (share + 1) * step - 2**63 - 1)


def _sampled(pairs: DataFrame, counts: DataFrame, root: Root, folder: str) -> tuple[DataFrame, DataFrame]:
    """Pairs seen repeatedly and words, with their tables summed over the sweeps after the burn-in."""
    spark = pairs.sparkSession

    def kept(df: DataFrame, name: str, sweep: int) -> DataFrame:
        path = f"{folder}/{name}-{sweep % 2}"  # takes the place of the sweep before the last
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    seats = pairs.where("n > 1").select("context", "word", "n", F.lit(1).cast("long").alias("t"), F.lit(0).cast("long").alias("total"))
    seen = counts.select("word", "n", F.col("inside").alias("followed"), F.col("outside").alias("follows"))
    none = F.lit(0).cast("long")
    state = counts.select("*", F.lit(1).cast("long").alias("top"), *(none.alias(f"{c}_total") for c in ("inside", "outside", "top")))
    for sweep in range(SWEEPS):
        known = seats.join(state.select(F.col("word").alias("context"), "outside"), "context").join(state.select("word", "inside", "top"), "word")
        seats = kept(known.mapInArrow(_seated(root, sweep), seats.schema), "seats", sweep)
        more = seats.where("t > 1").withColumn("more", F.col("t") - 1)
        more = more.select("word", F.col("more").alias("in"), none.alias("out")).unionAll(more.select("context", none, "more"))
        more = more.groupBy("word").agg(F.sum("in").alias("in"), F.sum("out").alias("out"))
        totals = state.select("word", "inside_total", "outside_total", "top_total")
        state = seen.join(more, "word", "left").join(totals, "word").select(
            "word", "n", (F.col("followed") + F.coalesce("in", none)).alias("inside"), (F.col("follows") + F.coalesce("out", none)).alias("outside"),
            none.alias("top"), "inside_total", "outside_total", "top_total")
        state = state.mapInArrow(_topped(root, sweep), state.schema)
        if sweep >= BURN_IN:
            state = state.withColumns({f"{c}_total": F.col(f"{c}_total") + F.col(c) for c in ("inside", "outside", "top")})
        state = kept(state, "words", sweep)
        r = state.agg(F.sum("inside").alias("inside"), F.sum("top").alias("top")).first()
        root.customers, root.tables = r.inside or 0, r.top or 0
    return seats, state


def train_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Fits the model to every whole text; null texts count as empty."""
    with scratch(docs.sparkSession, "language-model") as folder:
        pairs = docs.select(F.col(text).alias("text")).mapInArrow(_counted, "context long, word long, n long")
        pairs = pairs.repartition("context", "word").groupBy("context", "word").agg(F.sum("n").alias("n"))
        pairs = stored(pairs.sortWithinPartitions("context"), "pairs", folder)
        inside = pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count("n").alias("inside"))
        outside = pairs.groupBy(F.col("context").alias("word")).agg(F.count("n").alias("outside"))
        counts = stored(inside.join(outside, "word"), "words", folder)

        few = lambda c: [F.count_if(F.col(c) == 1).alias("once"), F.count_if(F.col(c) == 2).alias("twice")]
        of_pairs = pairs.agg(*few("n")).first()
        of_words = counts.agg(F.count("n").alias("words"), F.sum("n").alias("n"), F.sum("inside").alias("inside"), *few("inside")).first()
        root = Root(_discount(of_words.once, of_words.twice), _discount(of_pairs.once, of_pairs.twice), of_words.words, of_words.inside or 0, of_words.words)
        seats, state = _sampled(pairs, counts, root, folder)

        sweeps = SWEEPS - BURN_IN
        mean = lambda c: F.col(f"{c}_total") / sweeps
        r = state.agg(F.sum(mean("inside")).alias("inside"), F.sum(mean("top")).alias("top")).first()
        root.customers, root.tables = r.inside or 0, r.top or 0
        pull = STRENGTH + root.pair_discount * mean("outside")
        model = state.select("word", "n", F.log10(root.probability(mean("inside"), mean("top"))).alias("logs"), F.log10(pull / (STRENGTH + F.col("n"))).alias("fresh"))
        model = stored(model, "word-probabilities")

        tables = pairs.where("n = 1").select("context", "word", "n", F.lit(1.0).alias("t")).unionAll(seats.select("context", "word", "n", F.col("total") / sweeps))
        tables = tables.select("context", "word", _pair_key().alias("key"), "n", (F.col("n") - root.pair_discount * F.col("t")).cast("float").alias("own"))
        before = model.select(F.col("word").alias("context"), (F.col("fresh") + F.log10(STRENGTH + F.col("n"))).alias("pull"))
        gains = []
        for share in range(SHARES):
            known = tables.where(_share("key", share)).join(before, "context").drop("context").join(model.select("word", "logs"), "word")
            gain = F.log10(1 + F.col("own") / F.pow(F.lit(10.0), F.col("pull") + F.col("logs")))
            gains.append(stored(known.select("key", "n", gain.cast("float").alias("gain")), "pair-probabilities"))
        unknown = np.log10(min(root.probability(0, 0), 1))
    found = gains[0]
    for more in gains[1:]:
        found = found.unionAll(more)
    return LanguageModel(model, found, float(unknown), int(of_words.n or 0), of_words.words)


def _head(model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The commonest words and pairs, at most ``HEAD``: keys, logarithms of counts and scores, each at its slot.

    Of keys that share a slot the commonest stays; the others are joined like rare ones.
    """
    entries = model.entries()
    level = F.floor(F.log2("n") * 8)
    rest, least = HEAD, None
    for r in entries.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        rest -= r["count"]
        if rest < 0:
            break
        least = r.level
    rows = entries.where(level >= least if least is not None else F.lit(False)).toArrow()
    n = np.asarray(rows["n"])
    order = np.argsort(n, kind="stable")
    key = np.asarray(rows["key"]).view(np.uint64)[order]
    slot = _slot(key)
    keys, base, logs = np.zeros(1 << SLOTS, np.uint64), np.zeros(1 << SLOTS), np.zeros(1 << SLOTS)
    keys[slot], base[slot], logs[slot] = key, np.log10(n[order] + 0.5), np.asarray(rows["log"])[order]
    return keys, base, logs


def _slot(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(64 - SLOTS)).astype(np.int64)


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text.

    ``score`` is the model's log10 probability of the words and the end of the
    text; perplexity is 10 to the power of ``-score / n_tokens``.
    ``base_score`` is that of single-word counts plus one half.  Null texts
    count as empty.  Repeated keys are reported each.
    """
    head = docs.sparkSession.sparkContext.broadcast(_head(model))
    scale = np.log10(model.n_tokens + 0.5 * (model.vocabulary + 1))
    rests = [f"rest{share}" for share in range(SHARES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bases, logs = head.value
        step = np.uint64(2**64 // SHARES)
        for batch in batches:
            for rows, data, offsets in text_chunks(batch.column("text")):
                n = rows.stop - rows.start
                row, word = tokens(data, offsets)
                score, lists = np.zeros(n), []
                for code in (word, pair_keys(contexts(word), word)):
                    slot = _slot(code)
                    hit = keys[slot] == code
                    score += np.bincount(row[hit], logs[slot[hit]], n)
                    if code is word:
                        known = np.bincount(row[hit], minlength=n)
                        base = np.bincount(row[hit], bases[slot[hit]], n).astype(float)  # an empty count is of integers
                    lists.append((row[~hit], code[~hit]))
                on, code = (np.concatenate(x) for x in zip(*lists))
                order = np.argsort(on, kind="stable")
                on, code = on[order], code[order]
                share = (code ^ np.uint64(1 << 63)) // step
                rest = []
                for k in range(SHARES):
                    mine = share == k
                    ends = np.concatenate([[0], np.cumsum(np.bincount(on[mine], minlength=n))]).astype(np.int32)
                    rest.append(pa.ListArray.from_arrays(ends, code[mine].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(rows.start, n), pa.array(np.bincount(row, minlength=n)), pa.array(known), pa.array(base), pa.array(score), *rest],
                    names=["id", "n_tokens", "n_known", "base", "score", *rests])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = rows.select("id").schema.add("n_tokens", "long").add("n_known", "long").add("base", "double").add("score", "double")
    for name in rests:
        schema = schema.add(name, ArrayType(LongType()))
    with scratch(docs.sparkSession, "scores") as folder:
        partial = stored(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "partial", folder)
        sums = stored(partial.drop(*rests), "scores")
        entries = model.entries()
        single = F.col("key").bitwiseAND(F.lit(1)) == 0
        rare = []
        for share, name in enumerate(rests):
            found = partial.select("row", F.explode(name).alias("key")).join(entries.where(_share("key", share)), "key", "left")
            rare.append(stored(found.groupBy("row").agg(
                F.count_if(single & F.col("n").isNotNull()).alias("more"),
                F.sum(F.when(single, F.log10(F.coalesce("n", F.lit(0)) + 0.5))).alias("more_base"),
                F.sum(F.coalesce("log", F.when(single, F.lit(model.unknown)))).alias("more_score")), "rare-scores"))
    found = rare[0]
    for more in rare[1:]:
        found = found.unionAll(more)
    found = found.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more", "more_base", "more_score")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return sums.join(found, "row", "left").select(
        F.col("id").alias(key), "n_tokens", plus("n_known", "more").alias("n_known"),
        (plus("base", "more_base") - F.col("n_tokens") * float(scale)).alias("base_score"), plus("score", "more_score").alias("score"))

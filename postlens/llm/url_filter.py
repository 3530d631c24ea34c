"""Allowing or blocking urls by rules and, where none fits, by boosted trees.

The trees see lexical features only: length, depth, digit share, character
entropy, parameter counts, and how common and how often blocked a host's last
label is.  They learn from the urls that the rules decide.  A last label whose
decided urls all have one verdict tells the trees nothing about itself, as they
would otherwise repeat the rules' verdict for all its other urls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from postlens.llm.tables import stored

#: Rules of host and path with their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SAMPLE = 20000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a url; both empty without ``://`` or for null."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, upper.lower()), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is that of the url or a parent domain and whose path begins the url's; else null."""
    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        at = name.index("/")
        fits = ((host == name[:at]) | host.endswith("." + name[:at])) & path.startswith(name[at:])
        rule = F.when(fits, F.lit(name)).otherwise(rule)
    return rule


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.char_length(url)
    count = lambda text: length - F.char_length(F.replace(url, text, F.lit("")))
    share = lambda c: count(c) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(
        share(c) * F.log2(share(c))))
    return {
        "length": length, "host_length": F.char_length(host), "labels": F.size(F.split(host, r"\.")),
        "depth": F.size(F.split(path, "/")), "digits": F.char_length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": entropy, "parameters": count(F.lit("=")), "hyphens": count(F.lit("-")),
    }


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: dict[str, str] = RULES,
               sample: int = SAMPLE, trees: int = 10) -> DataFrame:
    """One row per page: key, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rule`` is the longest fitting one or null; its verdict holds.  Other urls
    are blocked when the trees give a probability (``score``) above one half.
    The trees are fitted to at most ``sample`` different urls that rules decide,
    those with the smallest hash.  Where the rules decide none or
    all one way, that verdict, or else ``allow``, holds for all others, with a
    null score.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_and_path(F.col(url))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    rows = pages.select(F.col(key).alias("key"), text.alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("ruled", verdicts[F.col("rule")]).withColumn("suffix", F.substring_index("host", ".", -1))
    numbers = _features(F.col("url"), F.col("host"), F.col("path"))
    rows = stored(rows.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in numbers.items()}), "urls")

    blocked = (F.col("ruled") == "block").cast("double")
    share = F.avg(blocked)
    mixed = (share > 0) & (share < 1)
    suffixes = rows.groupBy("suffix").agg(
        F.when(mixed, F.log1p(F.count(F.lit(1)))).otherwise(0.0).alias("suffix_count"),
        F.when(mixed, (F.sum(blocked) + 1) / (F.count("ruled") + 2)).otherwise(0.5).alias("suffix_blocked"))
    inputs = [*numbers, "suffix_count", "suffix_blocked"]
    rows = rows.join(stored(suffixes, "suffixes"), "suffix")
    ruled = rows.where("ruled is not null")
    few = ruled.select("url").distinct().orderBy(F.xxhash64("url"), "url").limit(sample)
    ruled = ruled.join(F.broadcast(few), "url", "left_semi").dropDuplicates(["url"]).select(*inputs, blocked.alias("blocked"))
    ruled = stored(ruled, "labelled-urls")
    kinds = [r.blocked for r in ruled.select("blocked").distinct().collect()]
    if len(kinds) == 2:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, seed=1),
        ]).fit(ruled)
        rows = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
        guess = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    else:
        rows = rows.withColumn("score", F.lit(None).cast("double"))
        guess = F.lit("block" if kinds == [1.0] else "allow")
    return rows.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"), "score")

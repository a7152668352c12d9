"""Filtering URLs by rules, and by the likelihood ratio of two character models where no rule fits.

The URLs that rules allow or block are the examples. For each of the two sets a variable-order Markov
model gives every character's probability after up to three others, smoothed with the next shorter
context. An undecided URL is judged by the mean logarithm of the two probabilities' ratio over its
characters; the limit is set on examples that the models have not seen.

Digits count as one character and rare characters as another, which bounds the models by the size of
the alphabet (``len(ALPHABET) ** 4`` rows), whatever the number of URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: (verdict, host and path): fits the host and its subdomains where the URL's path starts with the rule's.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Symbols of the models; 0 stands for any digit, ~ for any other character, ^ for the start.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./?=&%:#_-~^"
LONGEST = 4
#: Weight of the shorter context in a probability.
SMOOTHING = 2.0
#: One in so many examples sets the limit instead of training the models.
HELD_OUT = 5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first :// and the next /, ? or #, in small letters, and then up to ? or #."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_column(host: Column, path: Column, rules: list[tuple[str, str]], give: int) -> Column:
    """The verdict (give 0) or text (give 1) of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule[1].partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        out = F.when(fits, F.lit(rule[give])).otherwise(out)
    return out


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of a URL with the strings that end there: gram1 is itself, gram4 the longest."""
    text = F.regexp_replace(F.regexp_replace(F.translate("url", CAPITALS, SMALL), r"^[^:]*://", ""), r"[0-9]", "0")
    text = F.concat(F.lit("^" * (LONGEST - 1)), F.regexp_replace(text, r"[^a-z0./?=&%:#_-]", "~"))
    places = urls.select(*keep, text.alias("_text")).filter(F.length("_text") >= LONGEST).select(
        *keep, "_text", F.explode(F.sequence(F.lit(1), F.length("_text") - LONGEST + 1)).alias("_at"))
    return places.select(*keep, *(F.substring("_text", F.col("_at") + LONGEST - k, F.lit(k)).alias(f"gram{k}") for k in range(1, LONGEST + 1)))


def character_models(examples: DataFrame) -> DataFrame:
    """(gram, ratio) from examples (url, allowed): the log ratio of its last character's two probabilities."""
    one, other = F.sum(F.col("allowed").cast("long")), F.sum((~F.col("allowed")).cast("long"))
    grams = _grams(examples, "allowed").select("allowed", F.explode(F.array(*(f"gram{k}" for k in range(1, LONGEST + 1)))).alias("gram"))
    counts = materialize(grams.groupBy("gram").agg(one.alias("n_allow"), other.alias("n_block")))
    levels, shorter = [], None
    for k in range(1, LONGEST + 1):
        level = counts.filter(F.length("gram") == k).withColumn("context", F.substring("gram", 1, k - 1))
        totals = level.groupBy("context").agg(F.sum("n_allow").alias("all_allow"), F.sum("n_block").alias("all_block"))
        level = level.join(totals, "context")
        if shorter is None:
            level = level.withColumns({f"less_{c}": F.lit(1 / len(ALPHABET)) for c in ("allow", "block")})
        else:
            level = level.withColumn("suffix", F.substring("gram", 2, k)).join(
                shorter.select(F.col("gram").alias("suffix"), F.col("p_allow").alias("less_allow"), F.col("p_block").alias("less_block")), "suffix")
        shorter = materialize(level.select("gram", *(
            ((F.col(f"n_{c}") + SMOOTHING * F.col(f"less_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}") for c in ("allow", "block"))))
        levels.append(shorter.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio")))
    model = levels[0]
    for level in levels[1:]:
        model = model.union(level)
    return materialize(model)


def url_scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(url, difference) for every different URL: the mean log ratio, each character in its longest known context."""
    places = _grams(urls.select("url").distinct(), "url")
    for k in range(1, LONGEST + 1):
        known = model.filter(F.length("gram") == k).select(F.col("gram").alias(f"gram{k}"), F.col("ratio").alias(f"ratio{k}"))
        places = places.join(F.broadcast(known), f"gram{k}", "left")  # bounded by the alphabet
    ratio = F.coalesce(*(F.col(f"ratio{k}") for k in range(LONGEST, 0, -1)), F.lit(0.0))
    return places.groupBy("url").agg(F.avg(ratio).alias("difference"))


def calibrated_limit(scored: DataFrame) -> float:
    """The limit that best parts held-out examples (allowed, difference), by the mean of both classes' hit rates."""
    step = 0.01
    bins = scored.groupBy(F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "difference")) / step).alias("bin")).agg(
        F.sum(F.col("allowed").cast("long")).alias("good"), F.sum((~F.col("allowed")).cast("long")).alias("bad")).orderBy("bin").collect()
    good, bad = sum(r.good for r in bins), sum(r.bad for r in bins)
    best, limit, lost, caught = 0.0, 0.0, 0, 0
    for r in bins:  # at most 2001
        lost, caught = lost + r.good, caught + r.bad
        if good and bad and (gain := caught / bad - lost / good) > best:
            best, limit = gain, (r.bin + 0.5) * step
    return limit


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Judge every URL: by the longest rule that fits, else by the character models.

    Takes (page_id, url) and returns one row per input row: page_id, host, path, rule (its text, or
    null), verdict (allow or block) and difference (the models' mean log ratio; null where a rule
    decides). Without examples of both kinds the difference is 0 or close to it and the limit 0.

    Null URLs and those without :// have an empty host and path. A URL with no characters to judge has
    a difference of 0. Rows may repeat and page_id may be null. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns({"host": host, "path": path})
    judged = judged.withColumns({n: rule_column(F.col("host"), F.col("path"), rules, i) for i, n in enumerate(("decided", "rule"))})
    examples = judged.filter("decided is not null").select("url", (F.col("decided") == "allow").alias("allowed"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    model = character_models(examples.filter(~held_out))
    tests = examples.filter(held_out).distinct()
    limit = calibrated_limit(url_scores(tests, model).join(tests, "url"))
    scores = url_scores(judged.filter("decided is null and url is not null"), model)
    # rows that need no score get keys of their own, so that they spread over all tasks
    key = F.coalesce(F.when(F.col("decided").isNull(), F.col("url")), F.concat(F.lit("no score "), F.xxhash64("page_id", "url")))
    out = judged.join(scores.withColumnRenamed("url", "_url"), key == F.col("_url"), "left")
    difference = F.when(F.col("decided").isNull(), F.coalesce("difference", F.lit(0.0)))
    return out.select("page_id", "host", "path", "rule", F.coalesce(
        "decided", F.when(difference >= limit, "allow").otherwise("block")).alias("verdict"), difference.alias("difference"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))

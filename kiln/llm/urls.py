"""URL filter: host and path rules, and a character language-model ratio for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs,
give each character a probability from up to four characters before it. A
count that is small leans on the next shorter context, down to a uniform
distribution. A URL's score is the difference of the two log-likelihoods per
character; the cut between accepting and rejecting is calibrated on the URLs
that rules decide.

Those URLs are all there is to learn from, so the models must not see what the
rules go by. Every URL is read without as many domain labels and path segments
as the longest rule names. What is left tells URLs of one domain apart.

Everything is a DataFrame plan: n-grams are exploded, counted and joined. The
model tables have one row per distinct n-gram over a 41-letter alphabet, so
they grow far slower than the URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import read_table, run_dir

ORDER = 5  # longest n-gram: a character and the four before it
SMOOTHING = 2.0  # weight of the shorter context, in occurrences
ALPHABET = 41
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int = 0) -> Column:
    """The longest rule that fits (or its verdict, with ``value`` 1); null if none does.

    A rule ``domain/path`` fits the domain and its subdomains, where the URL's
    path begins with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, prefix = rule[0].partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def unruled(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Host and path without the labels at the host's end and the segments at the path's beginning that rules look at."""
    labels = max((rule.partition("/")[0].count(".") + 1 for rule, _ in rules), default=0)
    segments = max((rule.partition("/")[2].count("/") for rule, _ in rules), default=0)
    names = F.split(host, r"\.")
    rest = F.array_join(F.slice(names, F.lit(1), F.greatest(F.size(names) - labels, F.lit(0))), ".")
    return F.concat(rest, F.regexp_replace(path, f"^(?:/[^/]*){{0,{segments}}}(?=/|$)", ""))


def _grams(df: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``address``: the character with the four before it."""
    text = F.regexp_replace(F.lower("address"), r"[^a-z0-9./_-]", "?")
    padded = F.concat(F.lit("^" * (ORDER - 1)), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(padded) - (ORDER - 1))
    return df.select(*keep, F.explode(F.transform(starts, lambda at: F.substring(padded, at, F.lit(ORDER)))).alias("gram"))


def fit(addresses: DataFrame) -> DataFrame:
    """Log-likelihood difference of accepted to rejected for every n-gram of (address, accepted).

    Rows whose ``accepted`` is null teach nothing, but their n-grams get a value
    as well: one that no other row holds leans on its shorter contexts.
    """
    counts = _grams(addresses, "accepted").groupBy("gram").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    shorter = None
    for n in range(1, ORDER + 1):
        level = counts.groupBy(F.substring("gram", ORDER + 1 - n, n).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = F.substring("gram", 1, n - 1)
        seen = level.groupBy(context.alias("context")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        level = level.withColumn("context", context).join(seen, "context")
        if shorter is None:
            level = level.withColumns({"p_good": F.lit(1 / ALPHABET), "p_bad": F.lit(1 / ALPHABET)})
        else:
            level = level.withColumn("suffix", F.substring("gram", 2, n - 1)).join(shorter, "suffix")
        smoothed = {f"p_{x}": (F.col(x) + SMOOTHING * F.col(f"p_{x}")) / (F.col(f"all_{x}") + SMOOTHING) for x in ("good", "bad")}
        level = level.withColumns(smoothed)
        shorter = level.select(F.col("gram").alias("suffix"), "p_good", "p_bad")
    return level.select("gram", (F.log("p_good") - F.log("p_bad")).alias("gain"))


def score(df: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """The average gain per character for every key, from a model of these addresses."""
    return _grams(df, key).join(model, "gram").groupBy(key).agg(F.avg("gain").alias("score"))


def judge(df: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", key: str = "page_id") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to every row.

    Rules decide first. For other URLs the score decides: it must reach the
    middle between the median scores of accepted and rejected URLs. Without
    both kinds there is nothing to learn from, and URLs without a rule are
    allowed. Null URLs and URLs without ``://`` have an empty host and path and
    are scored as such. Rows with equal or null keys are scored by their URL.
    Input columns with these names are replaced.
    """
    made = ["host", "path", "rule", "score", "verdict"]
    parts = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in made or c == url], host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    ruled = parts.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "verdict": matching_rule(F.col("host"), F.col("path"), rules, 1)})

    spark = df.sparkSession
    ruled = ruled.withColumn("_address", unruled(F.col("host"), F.col("path"), rules))
    model_path, scores_path = run_dir(spark, "url-model"), run_dir(spark, "url-scores")
    known = ruled.select(F.col("_address").alias("address"), (F.col("verdict") == "allow").alias("accepted"))
    fit(known).write.parquet(model_path)
    score(known.select("address").distinct(), spark.read.parquet(model_path), "address").write.parquet(scores_path)
    scores = spark.read.parquet(scores_path).withColumnRenamed("address", "_address")
    scored = ruled.select("_address", "verdict").where("verdict IS NOT NULL").distinct().join(scores, "_address")
    good, bad = scored.agg(*[F.percentile_approx(F.when(F.col("verdict") == v, F.col("score")), 0.5, 1000) for v in ("allow", "block")]).first()
    cut = (good + bad) / 2 if good is not None and bad is not None else None
    verdict = F.lit("allow") if cut is None else F.when(F.col("score") >= cut, "allow").otherwise("block")
    joined = ruled.join(scores, "_address", "left")
    joined = joined.withColumn("verdict", F.coalesce("verdict", verdict))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns if c not in made], *[c for c in made])


def url_job(spark, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge(read_table(spark, tables, "pages").select("page_id", "url")).drop("url")

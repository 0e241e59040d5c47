"""Judge web pages by host: listed rules first, then trust spread over the links between hosts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.sources.tables import read_table

# Verdict, host, path prefix.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
# Scores add up to 1; they are spread until a step changes them by less than this in total, some steps at a time.
DAMPING, SETTLED, STEPS = 0.85, 1e-4, 5


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits as a struct of verdict, rule and whether it covers the whole host, or null."""
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    by_length = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*(F.when(fits(h, p), F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule"), F.lit(p == "/").alias("whole")))
                        for v, h, p in by_length))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Weighted links between hosts (``src``, ``dst``, ``weight``): absolute links of the pages, and
    from each host to the domain above it and back, as they share an owner.  Self-links are left out."""
    hrefs = F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")),
                                 F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    pages = pages.select(host_of(F.col(url_col)).alias("src"), hrefs.alias("hrefs")).where("src <> ''")
    absolute = pages.select("src", F.explode("hrefs").alias("href")).select(
        "src", host_of(F.when(F.col("href").startswith("//"), F.concat(F.lit("http:"), F.col("href"))).otherwise(F.col("href"))).alias("dst"))
    counted = absolute.where("dst <> '' and src <> dst").groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    # Every suffix of two labels or more is a domain of its own.
    labels = F.split("src", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.arrays_zip(F.slice(chain, 1, F.size(chain) - 1).alias("low"), F.slice(chain, 2, F.size(chain)).alias("high"))
    above = (pages.select("src").distinct().where(F.size(labels) > 2).select(F.explode(steps).alias("s"))
             .select("s.low", "s.high").where("low is not null and high is not null").distinct())
    up = above.select(F.col("low").alias("src"), F.col("high").alias("dst"), F.lit(1.0).alias("weight"))
    down = above.select(F.col("high").alias("src"), F.col("low").alias("dst"), F.lit(1.0).alias("weight"))
    return reduce(DataFrame.union, (counted, up, down)).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Personalised PageRank per host: ``trust`` follows links from trusted seeds, ``distrust`` runs
    against them from blocked seeds.

    ``seeds`` has ``host``, ``trust`` and ``distrust`` weights (each adds up to 1).  Both walks go
    in one pass, told apart by ``kind``.  Hosts that no walk reaches have no row.
    """
    both = links.select(F.lit("trust").alias("kind"), "src", "dst", "weight").union(
        links.select(F.lit("distrust"), F.col("dst"), F.col("src"), F.col("weight")))
    out = both.groupBy("kind", "src").agg(F.sum("weight").alias("all"))
    moves = stored(both.join(out, ["kind", "src"]).select(F.col("kind").alias("walk"), "src", "dst",
                                                          (F.col("weight") / F.col("all")).alias("part")))
    start = stored(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                                .alias("kind", "score")).where("score > 0"))
    base = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    rank = start.select("kind", "host", "score")
    step = lambda rank: (
        rank.join(moves, F.expr("kind = walk and host = src"))
            .select("kind", F.col("dst").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"))
            .union(base).groupBy("kind", "host").agg(F.sum("score").alias("score")))
    change = 1.0
    while change >= settled:
        for _ in range(STEPS - 1):
            rank = step(rank)
        # The last of some steps is compared with the one before, and written with it.
        both = rank.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before")).union(
            step(rank).select("kind", "host", "score", F.lit(0.0)))
        rank = stored(both.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")))
        change = rank.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
        rank = rank.drop("before")
    return rank.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k)
                                      for k in ("trust", "distrust")))


def judge_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                rules=RULES, margin: float = 0.0) -> DataFrame:
    """A verdict for every page: its longest fitting rule, else its host's spread trust.

    Trusted seeds are the hosts of allowed pages, blocked seeds those of pages that a rule for the
    whole host blocks (a rule for one path says nothing about the rest); both weigh by pages.  A host
    is blocked if its distrust is over ``1 + margin`` times its trust, so unknown hosts are allowed.  Null urls and urls without ``://`` have an empty host and are allowed;
    null html has no links; repeated rows each get their row.
    """
    judged = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    counts = stored(judged.where("found.verdict = 'allow' or found.whole").groupBy("host").agg(
        *(F.count(F.when(F.col("found.verdict") == v, 1)).cast("double").alias(n) for v, n in (("allow", "trust"), ("block", "distrust")))))
    total = counts.agg(F.sum("trust"), F.sum("distrust")).first()
    seeds = counts.select("host", *((F.col(n) / F.lit(t or 1.0)).alias(n) for n, t in zip(("trust", "distrust"), total)))
    scores = spread_trust(host_links(pages, url_col, html_col), seeds)
    blocked = F.coalesce(F.col("distrust") > F.col("trust") * (1 + margin), F.lit(False))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of ``pages`` with its host, path, rule and verdict."""
    return judge_pages(read_table(spark, data_dir, "pages"))

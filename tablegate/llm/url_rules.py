"""Judge urls by host and path rules, and by path templates learned per host.

Where no rule fits a url, its path template decides. Per host, the path's
segments form a tree; a segment that varies (it has digits, or its place has
many different values) becomes a wildcard. The rules label the tree: a
branch's purity is the share of its urls that they block, those without a rule
counting as harmless. A branch whose share does not differ significantly from
its parent's is merged into the parent, and a template is blocked when its
smoothed share reaches one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.plans.inputs import read

#: (verdict, host, start of the path); a rule also fits all subdomains of its host.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Path segments that a template keeps.
DEPTH = 3
#: Different values at one place of the tree from which on the place is a wildcard.
MANY_VALUES = 20
#: Urls that a parent's share counts for, and the z score from which a branch stands alone.
SMOOTHING, SIGNIFICANT = 4.0, 1.96
BLOCK_SHARE = 0.5


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for NULL or a url without ``://``."""
    start = F.locate("://", F.col(url))
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits the columns host and path, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _templates(urls: DataFrame) -> DataFrame:
    """Add t0 (the host), t1, ... (one more path segment each, wildcards in place of varying ones)."""
    parts = F.filter(F.split("path", "/"), lambda p: p != "")
    urls = urls.withColumn("t0", F.col("host"))
    for depth in range(1, DEPTH + 1):
        part = F.coalesce(F.get(parts, depth - 1), F.lit(""))
        urls = urls.withColumn("part", F.when(part.rlike(r"\d"), F.lit("*")).otherwise(part))
        values = urls.groupBy(f"t{depth - 1}").agg(F.approx_count_distinct("part").alias("values"))
        varied = values.where(F.col("values") > MANY_VALUES).select(f"t{depth - 1}", F.lit(True).alias("varied"))
        urls = (urls.join(varied, f"t{depth - 1}", "left")
                .withColumn(f"t{depth}", F.concat_ws("/", f"t{depth - 1}", F.when(F.col("varied"), "*").otherwise(F.col("part"))))
                .drop("part", "varied"))
    return urls


def _template_verdicts(urls: DataFrame) -> DataFrame:
    """Verdict of every full template, from ``urls`` with t0.. and blocked (1 or 0)."""
    names = [f"t{d}" for d in range(DEPTH + 1)]
    tree = urls.groupBy(*names).agg(F.count("*").alias("n"), F.sum("blocked").alias("bad"))
    prior = urls.agg(F.coalesce(F.avg("blocked"), F.lit(0.0)).alias("share"))
    tree = tree.crossJoin(F.broadcast(prior))  # one row
    for name in names:
        own = Window.partitionBy(name)
        # Templates are already summed, so a busy host is a few rows here.
        n, bad = F.sum("n").over(own), F.sum("bad").over(own)
        spread = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / n)
        stands_alone = F.abs(bad / n - F.col("share")) > SIGNIFICANT * spread
        smoothed = (bad + SMOOTHING * F.col("share")) / (n + SMOOTHING)
        tree = tree.withColumn("share", F.when(stands_alone, smoothed).otherwise(F.col("share")))
    return tree.select(names[-1], F.when(F.col("share") >= BLOCK_SHARE, "block").otherwise("allow").alias("learned"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of ``pages`` (page_id, url).

    A NULL url or one without ``://`` has an empty host and is judged by the
    templates like any other.
    """
    host, path = host_and_path("url")
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("fit", fitting_rule(rules))
            .withColumn("blocked", F.coalesce(F.col("fit.verdict") == "block", F.lit(False)).cast("int")))
    urls = _templates(urls)
    last = f"t{DEPTH}"
    return (urls.join(_template_verdicts(urls), last, "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", "learned").alias("verdict"), F.col(last).alias("template")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page's url."""
    return judge(read(spark, folder, "pages"))

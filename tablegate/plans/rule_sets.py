"""Which rejection rules are broken together, so that many rejections can be traced to one cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.rules import Rule
from tablegate.plans import trips
from tablegate.plans.inputs import silver_trips

#: A set of rules is reported from this share of the rejected rows on.
LEAST_SHARE = 0.001


def rules_together(rows: DataFrame, rules: list[Rule], least_share: float = LEAST_SHARE) -> DataFrame:
    """Every set of two or more ``rules`` that enough rows break together.

    A row supports a set if it breaks all of its rules, whatever else it breaks.
    ``lift`` compares the set's share of all rows with what the shares of its
    rules would make it if they had nothing to do with each other.

    Rows first shrink to their different combinations of broken rules, of which
    there are few; only those are taken apart into subsets, so the counts are
    exact and the rows are read once.
    """
    broken = sum((F.when(rule.fires(), 1 << k).otherwise(0).cast("long") for k, rule in enumerate(rules)), F.lit(0).cast("long"))
    combinations = rows.groupBy(broken.alias("broken")).agg(F.count("*").alias("trips"))
    total, rejected = combinations.agg(F.sum("trips"), F.sum(F.when(F.col("broken") > 0, F.col("trips")))).first()

    bits = F.array(*(F.lit(1 << k).cast("long") for k in range(len(rules))))
    subsets = F.aggregate(F.filter(bits, lambda bit: F.col("broken").bitwiseAND(bit) > 0), F.array(F.lit(0).cast("long")),
                          lambda made, bit: F.concat(made, F.transform(made, lambda own: own.bitwiseOR(bit))))
    counts = (combinations.where("broken > 0").select(F.explode(subsets).alias("rules"), "trips").where("rules > 0")
              .groupBy("rules").agg(F.sum("trips").alias("trip_count")))
    single = {row["rules"]: row["trip_count"] for row in counts.where(F.bit_count("rules") == 1).collect()}  # one row per rule

    def members(value):
        return [F.when(F.col("rules").bitwiseAND(F.lit(1 << k)) > 0, value(k, rule)) for k, rule in enumerate(rules)]

    expected = F.lit(1.0)
    for share in members(lambda k, rule: F.lit(single.get(1 << k, 0) / max(total or 0, 1))):
        expected = expected * F.coalesce(share, F.lit(1.0))
    return (counts.where((F.bit_count("rules") > 1) & (F.col("trip_count") >= least_share * (rejected or 0)))
            .select(F.concat_ws("; ", *members(lambda k, rule: F.lit(rule.reason))).alias("rules"),
                    F.bit_count("rules").alias("rule_count"), "trip_count",
                    (F.col("trip_count") / F.lit(total or 1) / expected).alias("lift"))
            .orderBy(F.desc("trip_count"), "rules"))


def rules_broken_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of rejection rules that at least a thousandth of the rejected trips break together."""
    return rules_together(silver_trips(spark, folder, lineage=False), trips.RULES)

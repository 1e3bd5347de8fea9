"""A key holding a third of all rows: results stay whole and plans aggregate before shuffling."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablegate.operators import kpi
from tablegate.operators.dedup import one_row_per_key, row_counts
from tablegate.operators.quality import duplicate_check


def hot_frame(spark, n=30_000):
    # A third of the rows share key -1; the rest have keys of their own.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 11).cast("double").alias("v"),
        F.col("id").alias("payload"))


def partial_before_exchange(plan: str) -> bool:
    first_exchange = plan.find("Exchange hashpartitioning")
    return first_exchange != -1 and ("partial_" in plan[first_exchange:] or "Partial" in plan[first_exchange:])


def test_dedup_keeps_one_row_per_hot_key(spark):
    df = hot_frame(spark)
    out = one_row_per_key(df, ["k"])
    rows = out.collect()
    assert len(rows) == 20_001
    hot = [r for r in rows if r.k == -1]
    assert len(hot) == 1 and hot[0].payload == 0
    assert partial_before_exchange(out._jdf.queryExecution().executedPlan().toString())


def test_duplicate_counts_with_a_hot_key(spark):
    df = hot_frame(spark)
    r = duplicate_check(df, ["k"]).first()
    assert (r.total_count, r.failed_count) == (30_000, 9_999)
    counts = row_counts(df.select("k", "v"), ["k", "v"]).first()
    assert counts.distinct_count == df.select("k", "v").distinct().count()


def test_kpi_partial_aggregation_on_hot_group(spark):
    df = hot_frame(spark)
    table = kpi.kpi_table(df, ["k"], [kpi.count("n"), kpi.total("s", "v")], order=False)
    hot = table.filter("k = -1").first()
    assert hot.n == 10_000
    assert hot.s == sum(float(i % 11) for i in range(0, 30_000, 3))
    assert partial_before_exchange(table._jdf.queryExecution().executedPlan().toString())

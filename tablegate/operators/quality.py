"""Data-quality checks evaluated as one distributed aggregate.

Each :class:`Check` is a name and a SQL predicate that is true for a failing
row. :func:`run_checks` computes the row count and every failure count in a
single ``agg`` (one scan, one tiny exchange), then turns the counters into
one result row per check in suite order.

Result rows: ``check_name, status, failed_count, total_count, failure_rate``.
``status`` is ``PASS`` only with zero failures; ``failure_rate`` is
``failed / total`` unrounded, 0.0 when there are no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.operators.dedup import row_counts

RESULT_COLUMNS = ["check_name", "status", "failed_count", "total_count", "failure_rate"]


@dataclass(frozen=True)
class Check:
    check_name: str
    fails_when: str

    def failing(self) -> Column:
        return F.coalesce(F.expr(self.fails_when), F.lit(False))


def _num(v) -> str:
    return f"{v}"


def _q(column: str) -> str:
    return f"`{column}`"


def not_null(column: str) -> Check:
    """Fails on NULL. NaN is a value and passes."""
    return Check(f"Non-null check for {column}", f"{_q(column)} IS NULL")


def positive(column: str) -> Check:
    """Fails on values at or below zero; NULL passes."""
    return Check(f"Positive value check for {column}", f"{_q(column)} <= 0")


def in_range(column: str, min_value, max_value) -> Check:
    """Fails outside the inclusive range; NULL passes, NaN fails."""
    return Check(f"Range check for {column} ({_num(min_value)} to {_num(max_value)})",
                 f"NOT ({_q(column)} BETWEEN {min_value!r} AND {max_value!r})")


def max_value(column: str, maximum) -> Check:
    """Fails above the inclusive maximum; NULL passes, NaN fails."""
    return Check(f"Maximum value check for {column} <= {_num(maximum)}", f"{_q(column)} > {maximum!r}")


def timestamp_order(start_column: str, end_column: str) -> Check:
    """Fails unless end is strictly after start; a NULL comparison passes."""
    return Check(f"Timestamp order check: {end_column} > {start_column}",
                 f"{_q(end_column)} <= {_q(start_column)}")


def score(check_name: Column, failed: Column, total: Column) -> list[Column]:
    """The result columns of one check from its counters."""
    failed = failed.cast("bigint")
    total = total.cast("bigint")
    return [
        check_name.alias("check_name"),
        F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        failed.alias("failed_count"),
        total.alias("total_count"),
        F.coalesce(F.try_divide(failed.cast("double"), total.cast("double")), F.lit(0.0)).alias("failure_rate"),
    ]


def check_counters(checks: list[Check], where: Column | None = None) -> list[Column]:
    """Aggregate expressions: ``total`` and one ``f{i}`` failure counter per check.

    With ``where`` only rows for which it holds are counted, which lets one
    scan evaluate a suite over a subset next to other counters.
    """
    scope = F.lit(True) if where is None else where
    out = [F.count_if(scope).alias("total")]
    out += [F.count_if(scope & c.failing()).alias(f"f{i}") for i, c in enumerate(checks)]
    return out


def results_from_counters(counters: DataFrame, checks: list[Check], with_ordinal: bool = True) -> DataFrame:
    """Explode a one-row counter frame into one result row per check, in order."""
    entries = []
    for i, c in enumerate(checks):
        fields = score(F.lit(c.check_name), F.col(f"f{i}"), F.col("total"))
        if with_ordinal:
            fields = [F.lit(i + 1).alias("ordinal")] + fields
        entries.append(F.struct(*fields))
    keep = [c for c in counters.columns if c != "total" and not (c.startswith("f") and c[1:].isdigit())]
    return counters.select(*keep, F.inline(F.array(*entries)))


def results_array(checks: list[Check]) -> Column:
    """The results as one ``array<struct>`` column, for nesting in a report."""
    return F.array(*[F.struct(*score(F.lit(c.check_name), F.col(f"f{i}"), F.col("total")))
                     for i, c in enumerate(checks)])


def run_checks(df: DataFrame, checks: list[Check], with_ordinal: bool = True) -> DataFrame:
    """Evaluate a suite in one pass: one result row per check, in suite order."""
    return results_from_counters(df.agg(*check_counters(checks)), checks, with_ordinal)


def duplicate_check(df: DataFrame, keys: list[str], with_distinct: bool = False) -> DataFrame:
    """Key uniqueness as a check result: failures = rows - distinct keys.

    Three rows sharing a key count 2; NULL keys equal each other. One
    group-by on the key counts both, a hot key collapsing on the map side.
    """
    counters = row_counts(df, list(keys))
    name = f"Duplicate check for columns {list(keys)!r}"
    cols = score(F.lit(name), F.col("total") - F.col("distinct_count"), F.col("total"))
    if with_distinct:
        cols.append(F.col("distinct_count").cast("bigint").alias("distinct_count"))
    return counters.select(*cols)

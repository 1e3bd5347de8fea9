"""Rule-based quarantine: tag rows with every rule they break, then split.

A :class:`Rule` is a reason text and a SQL predicate that is true when the
row breaks the rule. A predicate that evaluates to NULL does not fire.
Predicates are kept as SQL text so that rule sets can be declared at
import time, before any session exists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_COLUMN = "rejection_reason"
REASON_SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    rule_id: str
    reason: str
    violated_when: str

    def fires(self) -> Column:
        """True when the rule fires; FALSE (never NULL) otherwise."""
        return F.coalesce(F.expr(self.violated_when), F.lit(False))


def any_fires(rules: list[Rule]) -> Column:
    """True when at least one rule fires. NULL predicates count as not firing."""
    cond = F.lit(False)
    for r in rules:
        cond = cond | r.fires()
    return cond


def reason_text(rules: list[Rule]) -> Column:
    """Reason texts of every firing rule, in rule order, joined by ``"; "``.

    ``concat_ws`` skips the NULLs of rules that do not fire, and yields ``''``
    (never NULL) when none fires.
    """
    return F.concat_ws(REASON_SEPARATOR, *[F.when(r.fires(), F.lit(r.reason)) for r in rules])


def tag(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Append ``rejection_reason`` to every row."""
    return df.withColumn(REASON_COLUMN, reason_text(rules))


def split(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Valid rows (no rule fires, no reason column) and rejected rows (with reasons).

    Both sides filter on booleans, so the reason text is only built for
    rejected rows; the two sides partition the input exactly.
    """
    broken = any_fires(rules)
    valid = df.filter(~broken)
    rejected = tag(df.filter(broken), rules)
    return valid, rejected


def valid_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows on which no rule fires."""
    return df.filter(~any_fires(rules))


def rule_hits(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """How many rows each rule fires on, in one aggregate: rule_id, reason, hit_count."""
    counts = df.agg(*[F.count_if(r.fires()).alias(f"h{i}") for i, r in enumerate(rules)])
    entries = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.reason).alias("reason"),
                        F.col(f"h{i}").cast("bigint").alias("hit_count"))
               for i, r in enumerate(rules)]
    return counts.select(F.inline(F.array(*entries)))

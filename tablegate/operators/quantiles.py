"""Exact quantiles with linear interpolation, without sorting or shuffling the values.

For each column and each ``q`` the result is the value at 0-based rank
``q * (n - 1)``, interpolated linearly between the two neighbouring order
statistics (the definition pandas and SQL ``quantile_cont`` use).

A sketch first brackets each wanted rank between two values. Then the rows
below the bracket are counted, exactly, and only the values inside it are
ranked. If too many lie inside, the bracket is narrowed by a sketch of those
alone; each such pass leaves about a hundredth of them. If a sketch was wrong,
the counts show it and the bracket is widened. Every pass is one aggregate with
partial sums, and the driver holds a few numbers per quantile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values kept per level of a sketch, and the share of ranks by which a bracket reaches to either side.
SKETCH_VALUES = 1000
MARGIN = 0.005
#: Values inside a bracket that are ranked in one window.
MOST_INSIDE = 1_000_000


@dataclass
class _Bracket:
    """Values that enclose the order statistics ``first`` and ``last`` (0-based ranks).

    The quantile lies ``part`` of the way from one to the other.
    """

    column: str
    q: float
    first: int
    last: int
    part: float
    low: float
    high: float
    below: int = 0
    settled: bool = False


def _margins(rank: float, count: int) -> list[float]:
    """Shares of ``count`` a little below and above the share of ``rank``."""
    share = rank / max(count - 1, 1)
    return [max(share - MARGIN - 1 / count, 0.0), min(share + MARGIN + 1 / count, 1.0)]


def _begin(df: DataFrame, values: dict[str, Column], qs: list[float]) -> tuple[list[_Bracket], dict[str, tuple[float, float]]]:
    """First brackets from one sketch per column, and each column's least and greatest value."""
    shares = [0.0, 1.0, *(max(q - MARGIN, 0.0) for q in qs), *(min(q + MARGIN, 1.0) for q in qs)]
    sketches = df.agg(*(a for k, v in enumerate(values.values()) for a in (
        F.count(v).alias(f"n{k}"), F.kll_sketch_agg_double(v, F.lit(SKETCH_VALUES)).alias(f"s{k}"))))
    row = sketches.select(*(c for k in range(len(values)) for c in (f"n{k}", F.when(
        F.col(f"n{k}") > 0, F.kll_sketch_get_quantile_double(f"s{k}", F.array(*map(F.lit, shares)))).alias(f"v{k}")))).first()
    brackets, ends = [], {}
    for k, column in enumerate(values):
        count, cuts = row[f"n{k}"], row[f"v{k}"]
        if count:
            ends[column] = cuts[0], cuts[1]
            for i, q in enumerate(qs):
                at = q * (count - 1)
                brackets.append(_Bracket(column, q, math.floor(at), math.ceil(at), at % 1, cuts[2 + i], cuts[2 + len(qs) + i]))
    return brackets, ends


def _narrow(df: DataFrame, values: dict[str, Column], brackets: list[_Bracket], ends: dict, most_inside: int) -> None:
    """Count what lies below and inside each open bracket; settle it, or move its ends."""
    def inside(b: _Bracket) -> Column:
        return F.when(values[b.column].between(b.low, b.high), values[b.column])

    counts = df.agg(*(a for k, b in enumerate(brackets) for a in (
        F.count_if(values[b.column] < b.low).alias(f"b{k}"), F.count(inside(b)).alias(f"n{k}")))).first()
    wide = []
    for k, b in enumerate(brackets):
        b.below, count = counts[f"b{k}"], counts[f"n{k}"]
        if b.first < b.below:
            b.low = ends[b.column][0]
        if b.last >= b.below + count:
            b.high = ends[b.column][1]
        if b.below <= b.first and b.last < b.below + count:
            b.settled = count <= most_inside or b.low == b.high
            if not b.settled:
                wide.append((b, count))
    if not wide:
        return
    sketches = df.agg(*(F.kll_sketch_agg_double(inside(b), F.lit(SKETCH_VALUES)).alias(f"s{k}") for k, (b, _) in enumerate(wide)))
    cuts = sketches.select(*(F.kll_sketch_get_quantile_double(f"s{k}", F.array(
        F.lit(_margins(b.first - b.below, count)[0]), F.lit(_margins(b.last - b.below, count)[1]))).alias(f"v{k}")
        for k, (b, count) in enumerate(wide))).first()
    for k, (b, _) in enumerate(wide):
        # A bracket that no longer narrows holds few different values, however many rows.
        b.settled = (b.low, b.high) == tuple(cuts[f"v{k}"])
        b.low, b.high = cuts[f"v{k}"]


def exact_quantiles(df: DataFrame, values: dict[str, Column], qs: list[float], most_inside: int = MOST_INSIDE) -> DataFrame:
    """``column_name, q, quantile`` for every column of ``values`` (name -> numeric expression) with at least one value.

    NULLs are left out; the expressions may not yield NaN.
    """
    values = {name: value.cast("double") for name, value in values.items()}
    brackets, ends = _begin(df, values, qs)
    while open_ := [b for b in brackets if not b.settled]:
        _narrow(df, values, open_, ends, most_inside)
    # A bracket around a single value needs no ranks. Frequent values, which most rows hold, usually end up so.
    single = df.sparkSession.createDataFrame([(b.column, b.q, b.low) for b in brackets if b.low == b.high],
                                             "column_name string, q double, quantile double")
    brackets = [b for b in brackets if b.low != b.high]
    if not brackets:
        return single

    own = F.array(*(F.when(values[b.column].between(b.low, b.high), F.struct(F.lit(k).alias("bracket"), values[b.column].alias("value")))
                    for k, b in enumerate(brackets)))
    anywhere = reduce(or_, (values[b.column].between(b.low, b.high) for b in brackets))
    counted = (df.where(anywhere).select(F.explode(F.filter(own, lambda x: x.isNotNull())).alias("own")).groupBy("own.bracket", "own.value")
               .agg(F.count("*").alias("rows")))
    wanted = df.sparkSession.createDataFrame(
        [(k, b.column, b.q, b.first, b.last, b.part, b.below) for k, b in enumerate(brackets)],
        "bracket int, column_name string, q double, first long, last long, part double, below long")
    end = F.sum("rows").over(Window.partitionBy("bracket").orderBy("value"))
    ranked = counted.withColumn("end", end).join(F.broadcast(wanted), "bracket").withColumn("end", F.col("end") + F.col("below"))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("end") - F.col("rows") <= F.col(rank)) & (F.col(rank) < F.col("end")), F.col("value")))

    low, high = F.col("low"), F.col("high")
    return (ranked.groupBy("column_name", "q").agg(at("first").alias("low"), at("last").alias("high"), F.max("part").alias("part"))
            .select("column_name", "q", (low + F.col("part") * (high - low)).alias("quantile")).union(single))

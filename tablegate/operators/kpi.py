"""KPI tables: grouped counts, sums, means and ratios of rounded sums.

A KPI table is declared as keys plus a list of :class:`Measure`. It is
computed in two steps so that coarser tables can reuse a finer aggregate:

1. :func:`partials` groups the rows by the finest keys and keeps exact,
   unrounded sums and non-NULL counts. Spark plans this as a partial
   (map-side) and a final hash aggregate, so a hot key never reaches one
   task as raw rows.
2. :func:`finish` re-groups partials by the wanted keys if needed and turns
   them into rounded measures.

Means are ``sum / count`` over non-NULL values, like ``avg``. Ratios are
taken between *already rounded* outputs and are NULL when the rounded
denominator is 0 or NULL. A NaN input makes its sum and mean NaN.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.columns import round_half_up


@dataclass(frozen=True)
class Measure:
    """One output column.

    kind: ``count`` (rows), ``sum`` or ``mean`` of ``column``, or ``ratio``
    of two earlier outputs (``column`` / ``denominator`` * ``scale``).
    """

    name: str
    kind: str
    column: str | None = None
    denominator: str | None = None
    scale: float = 1.0
    places: int = 2


def count(name: str = "trip_count") -> Measure:
    """Rows per group."""
    return Measure(name, "count")


def total(name: str, column: str) -> Measure:
    """Rounded sum of ``column``."""
    return Measure(name, "sum", column)


def mean(name: str, column: str) -> Measure:
    """Rounded mean of the non-NULL values of ``column``."""
    return Measure(name, "mean", column)


def ratio(name: str, numerator: str, denominator: str, scale: float = 1.0) -> Measure:
    """Rounded ``numerator / (denominator / scale)`` of two earlier outputs; NULL on a zero denominator."""
    return Measure(name, "ratio", numerator, denominator, scale)


def _value_columns(measures: list[Measure]) -> list[str]:
    cols: list[str] = []
    for m in measures:
        if m.kind in ("sum", "mean") and m.column not in cols:
            cols.append(m.column)
    return cols


def partials(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key: row count ``_rows``, and ``_s_<c>`` / ``_n_<c>`` (sum, non-NULL count) per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.sum(F.col(c)).alias(f"_s_{c}"), F.count(F.col(c)).alias(f"_n_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def regroup(parts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Combine partials to coarser ``keys``; sums and counts add up exactly."""
    aggs = [F.sum("_rows").alias("_rows")]
    for c in columns:
        aggs += [F.sum(f"_s_{c}").alias(f"_s_{c}"), F.sum(f"_n_{c}").alias(f"_n_{c}")]
    return parts.groupBy(*keys).agg(*aggs)


def all_levels(parts: DataFrame, keys: dict[str, str], columns: list[str]) -> DataFrame:
    """Combine partials at every subset of ``keys``, down to the grand total, in one pass.

    ``keys`` names a flag for each key. Where the flag is true the row covers
    all values of the key, which is NULL; a NULL with the flag false is a
    stored one. The rows repeated per subset are partials, not the facts.
    """
    aggs = [F.sum("_rows").alias("_rows")]
    for c in columns:
        aggs += [F.sum(f"_s_{c}").alias(f"_s_{c}"), F.sum(f"_n_{c}").alias(f"_n_{c}")]
    flags = [F.grouping(key).cast("boolean").alias(flag) for key, flag in keys.items()]
    return parts.cube(*keys).agg(*flags, *aggs)


def _measure(m: Measure) -> Column:
    if m.kind == "count":
        return F.col("_rows").cast("bigint")
    if m.kind == "sum":
        return round_half_up(F.col(f"_s_{m.column}"), m.places)
    if m.kind == "mean":
        return round_half_up(F.try_divide(F.col(f"_s_{m.column}"), F.col(f"_n_{m.column}").cast("double")), m.places)
    raise ValueError(f"unknown measure kind {m.kind}")


def finish(parts: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """Rounded measures from partials grouped exactly by ``keys``."""
    direct = [m for m in measures if m.kind != "ratio"]
    out = parts.select(*keys, *[_measure(m).alias(m.name) for m in direct])
    ratios = [m for m in measures if m.kind == "ratio"]
    if ratios:
        out = out.withColumns({
            m.name: round_half_up(
                F.when(F.col(m.denominator) != 0,
                       F.col(m.column) / (F.col(m.denominator) / F.lit(m.scale))),
                m.places)
            for m in ratios
        })
    return out.select(*keys, *[m.name for m in measures])


def kpi_table(df: DataFrame, keys: list[str], measures: list[Measure], order: bool = True) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures``; ordered by the keys."""
    out = finish(partials(df, keys, _value_columns(measures)), keys, measures)
    return out.orderBy(*keys) if order else out


def kpi_from_partials(parts: DataFrame, part_keys: list[str], keys: list[str],
                      measures: list[Measure], order: bool = True) -> DataFrame:
    """A KPI table at ``keys`` from partials computed at ``part_keys`` (a superset)."""
    cols = _value_columns(measures)
    grouped = parts if list(keys) == list(part_keys) else regroup(parts, keys, cols)
    out = finish(grouped, keys, measures)
    return out.orderBy(*keys) if order else out


def value_columns(measures: list[Measure]) -> list[str]:
    """The input columns whose sums and counts ``measures`` need."""
    return _value_columns(measures)

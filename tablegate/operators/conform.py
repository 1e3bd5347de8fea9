"""Conforming raw tables to a declared layout.

A :class:`Field` says which source column feeds a target column and what
type it must have. :func:`conform` applies a list of fields in one
``select``: every source column not named is dropped, a missing source
column is an analysis error, and casts follow Spark's (ANSI) rules so that a
malformed value raises rather than silently turning into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from tablegate.functions.columns import clock_to_instant


@dataclass(frozen=True)
class Field:
    """Target column ``name`` of type ``dtype`` taken from source column ``source``."""

    name: str
    source: str
    dtype: str


def cast_field(df: DataFrame, field: Field, zone: str) -> Column:
    """``field`` of ``df`` with its target type and name; clock times are read in ``zone``."""
    src_type = df.schema[field.source].dataType
    c = F.col(field.source)
    if field.dtype == "timestamp" and isinstance(src_type, TimestampNTZType):
        # Zone-less clock times become instants in the named zone, not the
        # session's.
        session_zone = df.sparkSession.conf.get("spark.sql.session.timeZone", None)
        return clock_to_instant(c, zone, session_zone).alias(field.name)
    if field.dtype == "timestamp" and isinstance(src_type, TimestampType):
        return c.alias(field.name)
    return c.cast(field.dtype).alias(field.name)


def conform(df: DataFrame, fields: list[Field], keep: tuple[str, ...] = (), zone: str = "UTC") -> DataFrame:
    """Select, cast and rename ``fields``; carry ``keep`` columns as they are."""
    return df.select(*[cast_field(df, f, zone) for f in fields], *[F.col(k) for k in keep])


def match_by_name(df: DataFrame, target: StructType) -> DataFrame:
    """Reorder, rename and cast ``df`` to ``target``, matching names ignoring case.

    Used to reconcile a file written in an older layout (drifted integer
    widths, a column spelled differently) with the stored table. A target
    column with no counterpart is an error: nothing is invented.
    """
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            raise ValueError(f"column {f.name!r} is missing from the input layout")
        src_type = df.schema[src].dataType
        if src_type == f.dataType:
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def schema_check(schema: StructType, required: list[str]) -> list[tuple[str, str | None, str]]:
    """Compare a stored schema with the columns a step needs.

    Returns ``(column_name, found_type, status)`` for every required or
    present column: ``required`` (present and needed), ``missing`` (needed,
    absent; type NULL) or ``dropped`` (present, not needed). Names match
    exactly. This reads only the schema, never the rows.
    """
    present = {f.name: f.dataType.simpleString() for f in schema.fields}
    out = []
    for name in required:
        if name in present:
            out.append((name, present[name], "required"))
        else:
            out.append((name, None, "missing"))
    for f in schema.fields:
        if f.name not in required:
            out.append((f.name, present[f.name], "dropped"))
    return out

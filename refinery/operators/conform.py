"""Bring delivered text columns to their working types without touching anything else.

A feed spec names the columns that must exist (text keys and times) and the optional numeric
measures that are cast only when present. Every other column passes through unchanged in name,
type, value and position, so feeds that grow new columns keep them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.parsing import parse_plain_double, parse_utc_timestamp


@dataclass(frozen=True)
class Conform:
    """Target types of one feed.

    text: required columns kept as exact text (cast to string, never trimmed or case-folded).
    timestamps: required columns parsed from text as UTC times; unreadable text becomes NULL.
    doubles: optional measures parsed from plain decimal text; absent columns stay absent.
    """

    text: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    doubles: tuple[str, ...] = field(default_factory=tuple)

    def apply(self, df: DataFrame) -> DataFrame:
        return standardize(df, self.text, self.timestamps, self.doubles)


def _to_text(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("string")


def _to_timestamp(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        # wall-clock values are read as UTC; naming the zone keeps the session's own out of it
        return F.concat(F.col(name).cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp")
    return parse_utc_timestamp(name)


def _to_double(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DoubleType):
        return F.col(name)
    if isinstance(dtype, T.NumericType):
        return F.col(name).cast("double")
    return parse_plain_double(name)


def standardize(
    df: DataFrame,
    text: Iterable[str] = (),
    timestamps: Iterable[str] = (),
    doubles: Iterable[str] = (),
) -> DataFrame:
    """Cast required text and time columns and the optional double columns present in ``df``.

    Idempotent: already typed columns are left as they are. A missing required column raises
    ``ValueError`` naming it. Column order and all other columns are preserved.
    """
    text, timestamps, doubles = tuple(text), tuple(timestamps), tuple(doubles)
    present = set(df.columns)
    missing = [c for c in (*text, *timestamps) if c not in present]
    if missing:
        raise ValueError(f"required columns missing from input: {missing}")
    casts: dict[str, Column] = {}
    for name in text:
        casts[name] = _to_text(df, name)
    for name in timestamps:
        casts[name] = _to_timestamp(df, name)
    for name in doubles:
        if name in present:
            casts[name] = _to_double(df, name)
    if not casts:
        return df
    return df.select(*[casts[c].alias(c) if c in casts else F.col(c) for c in df.columns])

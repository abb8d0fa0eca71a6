"""Composable data-quality rules that tag rows instead of dropping them.

A rule chain is applied with :func:`tag`: every row gets ``dq_rule``, the name of the first rule
it fails, or NULL when it passes all of them. Each rule judges only rows that passed every earlier
rule, which matters for :class:`Unique`: the surviving row of a key is chosen among rows that
are still clean, so a row rejected earlier can never displace a good one. Clean rows and rejects
are then two filters of the same tagged frame (:func:`split`), so together they are always the
input as a multiset.

Scale notes
-----------
* :class:`Unique` picks each key's survivor with a grouped ``min`` over
  ``(order columns..., row id)``. The aggregate is combined map-side, so a key holding a third of
  all rows (a hot group of copies) is reduced before the shuffle; the survivor is joined back
  on the key, a join that adaptive execution splits when one key is skewed.
* The row id is ``monotonically_increasing_id()`` taken before any shuffle. It is stable for file
  scans and streaming micro-batches (the inputs of every job here), where each partition's rows
  come in file order. For an input whose row order within partitions is not reproducible (for
  example right after a shuffle), call :func:`tag` with ``stable_input=False``: the input is then
  checkpointed with its row ids to the session's checkpoint folder before tagging.
* :class:`References` joins to the *distinct* parent keys, so repeated parent rows never multiply
  child rows. Spark chooses broadcast or sort-merge from the measured size of that key set.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.parsing import parse_utc_timestamp, utc_literal

DQ_RULE = "dq_rule"
ROW_ID = "__dq_row_id"
_PREFIX = "__dq_"


class Rule(ABC):
    """One data-quality rule. ``mark`` tags untagged failing rows with the rule's name."""

    name: str

    @abstractmethod
    def mark(self, df: DataFrame, tag_col: str) -> DataFrame:
        """Return ``df`` with ``tag_col`` set to ``self.name`` on untagged rows that fail."""

    def needs_row_id(self) -> bool:
        return False

    def _tag(self, tag_col: str, fails: Column) -> Column:
        current = F.col(tag_col)
        return F.when(current.isNull() & fails, F.lit(self.name)).otherwise(current)


@dataclass(frozen=True)
class NotNull(Rule):
    """Completeness: a row fails when any required column is NULL (empty text and NaN pass)."""

    columns: Sequence[str]
    name: str = "not_null"

    def __post_init__(self):
        if not self.columns:
            raise ValueError("NotNull needs at least one required column")

    def mark(self, df, tag_col):
        fails = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in self.columns])
        return df.withColumn(tag_col, self._tag(tag_col, fails))


@dataclass(frozen=True)
class Unique(Rule):
    """Uniqueness: one row per key survives, every other row with the key fails.

    The survivor is the smallest row by ``order_by`` (default: first loaded, i.e. earliest
    ``ingest_ts`` then smallest ``source_file``), ties broken by a row id. Only the key is compared;
    NULL key values form one key value. ``row_id`` names a deterministic column that, together with
    the ``order_by`` columns, identifies a row (a position within its file, for example); when
    omitted, :func:`tag` adds a unique one to the input before any shuffle. ``taken`` may hold keys whose surviving
    row came before this input: all rows with such a key fail.
    """

    keys: Sequence[str]
    order_by: Sequence[str] = ("ingest_ts", "source_file")
    name: str = "duplicate"
    row_id: str | None = None
    keys_checked: bool = False  # set by ``tag`` when an earlier NotNull already rejects NULL keys
    taken: DataFrame | None = field(default=None, compare=False, repr=False)

    def __post_init__(self):
        if not self.keys:
            raise ValueError("Unique needs at least one key column")

    def needs_row_id(self) -> bool:
        return self.row_id is None

    def mark(self, df, tag_col):
        rid = self.row_id or ROW_ID
        key_alias = [f"{_PREFIX}k{i}" for i in range(len(self.keys))]
        first, rows, taken = f"{_PREFIX}first", f"{_PREFIX}rows", f"{_PREFIX}taken"
        aliased = [F.col(k).alias(a) for k, a in zip(self.keys, key_alias)]
        order = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(self.order_by)],
                         F.col(rid).alias("rid"))
        survivors = (df.where(F.col(tag_col).isNull()).groupBy(*aliased)
                     .agg(F.min(order).alias(first), F.count(F.lit(1)).alias(rows)))
        if self.taken is None:
            survivors = survivors.withColumn(taken, F.lit(False))
        else:
            # joined to one row per key, which is dealt out by key already, and not to the rows themselves
            before = self.taken.select(*[F.col(k).alias(f"{a}t") for k, a in zip(self.keys, key_alias)]).distinct()
            same = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(f"{a}t")) if not self.keys_checked
                                               else F.col(a) == F.col(f"{a}t") for a in key_alias])
            survivors = (survivors.join(before.withColumn(taken, F.lit(True)), same, "left")
                         .select(*key_alias, first, rows, F.coalesce(taken, F.lit(False)).alias(taken)))
        # a row alone with its key needs no comparison
        survivors = survivors.where((F.col(rows) > 1) | F.col(taken)).drop(rows)
        if self.keys_checked:
            # judged rows have non-NULL keys, so a plain equi-join finds their survivor
            cond = [F.col(k) == F.col(a) for k, a in zip(self.keys, key_alias)]
        else:
            cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(self.keys, key_alias)]
        cond = reduce(lambda a, b: a & b, cond)
        joined = df.join(survivors, cond, "left")
        fails = F.col(first).isNotNull() & (F.col(taken) | ~order.eqNullSafe(F.col(first)))
        return joined.withColumn(tag_col, self._tag(tag_col, fails)).drop(*key_alias, first, taken)


@dataclass(frozen=True)
class NotFuture(Rule):
    """Timeliness: a row fails when its time is later than ``as_of``; equal and NULL pass.

    Text columns are judged on a parsed copy; the column itself is left unchanged.
    """

    column: str
    as_of: datetime | str
    name: str = "future"

    def mark(self, df, tag_col):
        value = F.col(self.column)
        if not isinstance(df.schema[self.column].dataType, T.TimestampType):
            value = parse_utc_timestamp(value)
        fails = F.coalesce(value > utc_literal(self.as_of), F.lit(False))
        return df.withColumn(tag_col, self._tag(tag_col, fails))


@dataclass(frozen=True)
class References(Rule):
    """Referential integrity: a non-NULL value must equal a key of ``parent`` (exact text).

    A NULL reference passes. Parent keys are made distinct first, so repeated parent rows never
    multiply rows.
    """

    column: str
    parent: DataFrame = field(compare=False, repr=False)
    parent_key: str | None = None
    name: str = "orphan"

    def mark(self, df, tag_col):
        pk = f"{_PREFIX}parent_key"
        keys = (
            self.parent.select(F.col(self.parent_key or self.column).cast("string").alias(pk))
            .where(F.col(pk).isNotNull())
            .distinct()
        )
        joined = df.join(keys, F.col(self.column) == F.col(pk), "left")
        fails = F.col(self.column).isNotNull() & F.col(pk).isNull()
        return joined.withColumn(tag_col, self._tag(tag_col, fails)).drop(pk)


def tag(df: DataFrame, rules: Sequence[Rule], tag_col: str = DQ_RULE, stable_input: bool = True) -> DataFrame:
    """Add ``tag_col``: the name of the first rule in ``rules`` that a row fails, else NULL.

    Output has the input's columns in order, then ``tag_col``; one row per input row.
    ``stable_input=False`` checkpoints the input with its row ids first (see the module notes).
    """
    if tag_col in df.columns:
        raise ValueError(f"input already has a column named {tag_col!r}")
    columns = df.columns
    out = df
    if any(r.needs_row_id() for r in rules) and ROW_ID not in columns:
        out = out.withColumn(ROW_ID, F.monotonically_increasing_id())
        if not stable_input:
            from refinery.sources.tables import work_root

            work_root(df.sparkSession)
            out = out.checkpoint(eager=True)
    out = out.withColumn(tag_col, F.lit(None).cast("string"))
    required: set[str] = set()
    for rule in rules:
        if isinstance(rule, Unique) and set(rule.keys) <= required:
            rule = replace(rule, keys_checked=True)
        if isinstance(rule, NotNull):
            required |= set(rule.columns)
        out = rule.mark(out, tag_col)
    return out.select(*columns, tag_col)


def continue_tag(df: DataFrame, rules: Sequence[Rule], tag_col: str = DQ_RULE) -> DataFrame:
    """Apply more rules to an already tagged frame; rows tagged before keep their first rule."""
    columns = df.columns
    out = df
    if any(r.needs_row_id() for r in rules) and ROW_ID not in columns:
        out = out.withColumn(ROW_ID, F.monotonically_increasing_id())
    for rule in rules:
        out = rule.mark(out, tag_col)
    return out.select(*columns)


def split(tagged: DataFrame, tag_col: str = DQ_RULE) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejects)`` of a tagged frame: clean rows lose ``tag_col``, rejects keep it."""
    clean = tagged.where(F.col(tag_col).isNull()).drop(tag_col)
    rejects = tagged.where(F.col(tag_col).isNotNull())
    return clean, rejects


def check(df: DataFrame, rule: Rule, passed_col: str = "passed") -> DataFrame:
    """Judge every row by one rule: the input plus a boolean ``passed_col``."""
    tagged = tag(df, [rule], tag_col=f"{_PREFIX}tag")
    return tagged.withColumn(passed_col, F.col(f"{_PREFIX}tag").isNull()).drop(f"{_PREFIX}tag")


def first_loaded(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ingest_ts", "source_file")
) -> DataFrame:
    """Per key: ``n_rows`` and the ``kept_<col>`` values of the row :class:`Unique` would keep."""
    order = F.struct(*[F.col(c).alias(c) for c in order_by])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(order).alias(f"{_PREFIX}first"))
        .select(*keys, "n_rows", *[F.col(f"{_PREFIX}first.{c}").alias(f"kept_{c}") for c in order_by])
    )


def union_rejects(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping repeats; columns missing on one side are NULL there.

    Columns of the first input come first, then new columns in order of appearance.
    One input is returned unchanged; none is an error.
    """
    if not dfs:
        raise ValueError("union_rejects needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

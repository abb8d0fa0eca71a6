"""The silver rule chain applied incrementally as bronze rows stream in.

Each micro-batch (a set of whole files from a file stream) is handled in ``foreachBatch`` with
the same DataFrame rules as a batch run, plus one piece of state:

* ``not_null``, then ``duplicate`` within the batch: the first loaded row of each business key
  survives (grouped ``min`` combined map-side, so a hot key is reduced before any shuffle);
* ``duplicate`` across batches: a batch survivor whose key is already in the feed's *seen-keys*
  table was preceded by an earlier file, so it is a duplicate too. The seen-keys table is
  partitioned by the UTC month of the key's time column, and a batch reads only the months it
  touches. State grows with the keys, not with the batches;
* ``future`` and ``orphan`` row by row against the static parent keys.

Rejects are appended to the quarantine, clean rows to the silver table, new keys to the seen-keys
table and per-batch deltas to any derived tables. Every write replaces the partition of its batch
id, and the seen keys of a batch are only read by later batches, so a replayed micro-batch changes
nothing; the stream's checkpoint carries progress across restarts. The final clean table and
quarantine equal those of a batch run over the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.parsing import month_start, utc_date
from refinery.operators.quality import (
    DQ_RULE, ROW_ID, NotFuture, NotNull, References, Unique, split, tag)
from refinery.plans.context import RunContext
from refinery.plans.feeds import Feed
from refinery.plans.silver import quarantine_rows
from refinery.sources.tables import TableStore

# A derived output updated from each batch's clean rows: (table name, clean rows -> delta rows).
DeltaSink = tuple[str, Callable[[DataFrame], DataFrame]]

KEY_MONTH = "key_month"


def _part(batch_id: int) -> str:
    return f"b{batch_id:012d}"


class StreamingSilver:
    """Runs a feed's rule chain over a stream of bronze rows into ``store``."""

    def __init__(self, store: TableStore, feed: Feed, parent: DataFrame | None, ctx: RunContext,
                 deltas: Sequence[DeltaSink] = ()):
        if not feed.unique_key or not feed.time_column:
            raise ValueError(f"feed {feed.name} needs a unique key and a time column to stream")
        self.store = store
        self.feed = feed
        self.parent = parent
        self.ctx = ctx
        self.deltas = tuple(deltas)
        self.seen_table = f"{feed.silver_table}_seen_keys"
        # State has many folders, which the catalog would list anew for each batch, so it isn't registered there.
        self.state = TableStore(store.spark, store.root, store.layers, register_views=False)

    def _month(self):
        return month_start(utc_date(self.feed.time_column))

    def _seen_before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Keys of earlier batches in the months of this batch, which are few and so named in the filter."""
        if not self.state.exists(self.state.layers.silver, self.seen_table):
            return None
        months = [r.month for r in batch.select(self._month().alias("month")).distinct().collect() if r.month]
        return (self.state.read(self.state.layers.silver, self.seen_table)
                .where((F.col("run_part") < F.lit(_part(batch_id))) & F.col(KEY_MONTH).isin(months))
                .select(*self.feed.unique_key))

    def tag_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One micro-batch, standardised and tagged with its first failed rule."""
        feed, keys = self.feed, list(self.feed.unique_key)
        std = feed.conform.apply(batch)
        row_id = ROW_ID if ROW_ID in std.columns else None
        rules = [NotNull(feed.required), Unique(keys, row_id=row_id, taken=self._seen_before(std, batch_id)),
                 NotFuture(feed.time_column, self.ctx.as_of)]
        if feed.reference:
            rules.append(References(feed.reference[0], self.parent, "batch_id"))
        return tag(std, rules).drop(ROW_ID)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Tag one micro-batch and append its rejects, clean rows, new keys and deltas."""
        silver, part = self.store.layers.silver, _part(batch_id)
        # The months, the first row of each key and the rows themselves are taken from the batch, whose many small files are read once.
        rows = self.feed.conform.apply(batch).persist(StorageLevel.MEMORY_AND_DISK)
        # Four writes read the tagged rows. Spark keeps all shuffle partitions of stored rows, however small they are.
        tagged = None
        try:
            tagged = (self.tag_batch(rows, batch_id).coalesce(4 * self.store.spark.sparkContext.defaultParallelism)
                      .persist(StorageLevel.MEMORY_AND_DISK))
            clean, rejects = split(tagged)
            self.store.append_run(quarantine_rows(rejects, self.ctx), silver, self.feed.quarantine_table,
                                  f"stream-{part}")  # not the run id: another process may replay the batch
            self.store.append_run(clean, silver, self.feed.silver_table, part)
            new_keys = (tagged.where(F.col(DQ_RULE).isNull() | F.col(DQ_RULE).isin("future", "orphan"))
                        .select(self._month().alias(KEY_MONTH), *self.feed.unique_key)
                        .repartitionByRange(KEY_MONTH, *self.feed.unique_key))  # most keys of a batch can be of one month
            self.state.append_run(new_keys, silver, self.seen_table, part, partition_by=[KEY_MONTH])
            for table, delta in self.deltas:
                self.store.append_run(delta(clean), self.store.layers.gold, table, part)
        finally:
            for stored in (tagged, rows):
                if stored is not None:
                    stored.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = (stream.writeStream
                  .queryName(f"silver_{self.feed.name}")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(self.write_batch))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def read_appended(store: TableStore, layer: str, table: str) -> DataFrame:
    """All rows of an append table (every batch's partition), without the partition column."""
    return store.read(layer, table).drop("run_part")

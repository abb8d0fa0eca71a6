"""The layered table store: safe snapshot publishing and idempotent run-partitioned appends.

Tables live under one root as ``<root>/<layer>/<table>`` and are plain Parquet, so any Spark
reader can use them. Two kinds exist:

* **snapshot** tables (silver and gold) are replaced whole by :meth:`TableStore.publish`. Each
  publish writes a new snapshot directory and only then appends a pointer row to the table's
  ``_meta`` log, so a publish that fails midway leaves the previous snapshot current and complete.
  Earlier snapshots stay readable until :meth:`TableStore.expire_snapshots` drops them.
* **append** tables (quarantines) keep every run's rows in a ``run_part=<run id>`` folder.
  :meth:`TableStore.append_run` replaces that folder whole, so a retried run leaves exactly its own
  rows, even if it has none this time, and a new run id appends.

Columns are only ever added, and bind by name. An append whose columns have other types than the
table's is refused before anything is written.

The ``_meta`` log is itself written with Spark (one small JSON file per change), so the store works
on any file system Spark can write. Each current table is also registered as an external table
``<layer>.<table>`` in the session catalog for SQL users, with its declared columns; the store
registers tables again at startup with :meth:`TableStore.register_all`. A store object remembers the metadata it wrote or read, so
use one store object per writer.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_PARTITION = "run_part"
_EXPIRED = "expired"

_META_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("schema_json", T.StringType()),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the cluster's checkpoint directory.

    Reads ``spark.checkpoint.dir`` (or the directory set with ``setCheckpointDir``). Only a local
    session without one gets a fresh temporary folder, which is then also set as its checkpoint
    directory; a cluster session without one is an error, since executors need a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="refinery-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_root` for one run's tables."""
    return f"{work_root(spark)}/refinery/{label}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


class ClashingType(TypeError):
    """An append whose ``column`` has another type than the table's."""

    def __init__(self, table: str, column: str, known: str, given: str):
        super().__init__(f"table {table}: column {column} is {known}, not {given}")
        self.column = column


@dataclass(frozen=True)
class Layers:
    """Names of the three layers (used as folder names and catalog schemas)."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"


class TableStore:
    """Parquet tables under ``root``, published safely and registered in the catalog."""

    def __init__(self, spark: SparkSession, root: str, layers: Layers = Layers(), register_views: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layers = layers
        self.register_views = register_views
        self._known: dict[tuple[str, str], Row] = {}
        self._published: set[str] = set()

    # -- locations and metadata -------------------------------------------------------------
    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _meta_path(self, layer: str, name: str) -> str:
        return f"{self.location(layer, name)}/_meta"

    def _current(self, layer: str, name: str):
        if (layer, name) in self._known:
            return self._known[(layer, name)]
        try:
            meta = self.spark.read.schema(_META_SCHEMA).json(self._meta_path(layer, name))
            rows = meta.where(F.col("kind") != _EXPIRED).orderBy(F.col("seq").desc()).limit(1).collect()
        except AnalysisException:
            return None
        if rows:
            self._known[(layer, name)] = rows[0]
        return rows[0] if rows else None

    def _log(self, layer: str, name: str, kind: str, snapshot: str | None, run_id: str | None,
             schema: T.StructType) -> None:
        row = Row(seq=time.time_ns(), kind=kind, snapshot=snapshot, run_id=run_id, schema_json=schema.json())
        values = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(tuple(row), _META_SCHEMA.fields)]
        self.spark.range(1).select(*values).write.mode("append").json(self._meta_path(layer, name))
        if kind != _EXPIRED:
            self._known[(layer, name)] = row

    def exists(self, layer: str, name: str) -> bool:
        return self._current(layer, name) is not None

    # -- snapshot tables ----------------------------------------------------------------------
    def publish(self, df: DataFrame, layer: str, name: str, run_id: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace a table whole. Readers see the old or the new snapshot, never a partial one."""
        snapshot = f"{self.location(layer, name)}/snapshots/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(snapshot)
        self._published.add(snapshot)
        self._log(layer, name, "snapshot", snapshot, run_id, df.schema)
        self._register(layer, name)
        return self.read(layer, name)

    def snapshots(self, layer: str, name: str) -> DataFrame:
        """Snapshots that can be read, newest first: ``snapshot``, ``seq``, ``run_id``, ``schema_json`` and ``is_current``."""
        log = self.spark.read.schema(_META_SCHEMA).json(self._meta_path(layer, name)).where("snapshot IS NOT NULL")
        latest = F.max(F.struct("seq", "run_id", "schema_json"))
        known = log.groupBy("snapshot").agg(F.min("seq").alias("seq"), latest.alias("latest"), F.bool_or(F.col("kind") == _EXPIRED).alias("gone"))
        current = self._current(layer, name)
        return (known.where(~F.col("gone"))
                .select("snapshot", "seq", "latest.run_id", "latest.schema_json",
                        (F.col("snapshot") == F.lit(current.snapshot if current else None)).alias("is_current"))
                .orderBy(F.col("seq").desc()))

    def read_snapshot(self, layer: str, name: str, snapshot: str) -> DataFrame:
        """The rows of one of the table's :meth:`snapshots`."""
        found = self.snapshots(layer, name).where(F.col("snapshot") == snapshot).first()
        if found is None:
            raise LookupError(f"table {layer}.{name} has no readable snapshot {snapshot}")
        return self.spark.read.schema(T.StructType.fromJson(_json(found.schema_json))).parquet(snapshot)

    def expire_snapshots(self, layer: str, name: str, keep: int = 2) -> list[str]:
        """Drop all but the newest ``keep`` snapshots; the current one always stays.

        Dropped snapshots leave the list first, so that no new reader picks one, and then their data goes.
        A store removes only data that it published itself. The folders of older snapshots are returned, for
        whoever cleans up the storage.
        """
        old = [r.snapshot for r in self.snapshots(layer, name).collect()[max(keep, 1):] if not r.is_current]
        for snapshot in old:
            self._log(layer, name, _EXPIRED, snapshot, None, T.StructType())
        for snapshot in self._published.intersection(old):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(snapshot)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return [snapshot for snapshot in old if snapshot not in self._published]

    # -- append tables ------------------------------------------------------------------------
    def append_run(self, df: DataFrame, layer: str, name: str, run_id: str,
                   partition_by: Sequence[str] = ()) -> None:
        """Store ``df`` as run ``run_id`` of an append table, replacing that run's earlier rows.

        ``partition_by`` adds partition columns below the run (for pruning by readers).
        """
        current = self._current(layer, name)
        declared = T.StructType.fromJson(_json(current.schema_json)) if current else T.StructType()
        merged = _widen(declared, df.schema, f"{layer}.{name}")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.location(layer, name)}/data/{RUN_PARTITION}={quote(run_id, safe='')}")
        if current is None or len(merged.fields) != len(declared.fields):
            # the log only changes when the table is new or gains columns
            self._log(layer, name, "append", None, run_id, merged)
        self._register(layer, name)

    def add_columns(self, layer: str, name: str, fields: Iterable[T.StructField]) -> bool:
        """Declare new nullable columns on an existing table; old rows read NULL there.

        Columns the table already has are skipped, and a missing table is left alone; returns
        whether anything changed.
        """
        current = self._current(layer, name)
        if current is None:
            return False
        declared = T.StructType.fromJson(_json(current.schema_json))
        widened = _widen(declared, T.StructType(list(fields)), f"{layer}.{name}")
        if len(widened.fields) == len(declared.fields):
            return False
        self._log(layer, name, current.kind, current.snapshot, current.run_id, widened)
        self._register(layer, name)
        return True

    # -- reading --------------------------------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        """The current contents; append tables also show the ``run_part`` each row was stored under."""
        current = self._current(layer, name)
        if current is None:
            raise LookupError(f"table {layer}.{name} does not exist under {self.root}")
        declared = T.StructType.fromJson(_json(current.schema_json))
        if current.kind == "snapshot":
            # the logged schema is exact, so no footer has to be read to plan the scan
            return self.spark.read.schema(declared).parquet(current.snapshot)
        # every column ever declared; files written before a column existed read NULL there
        with_run = T.StructType(declared.fields + [T.StructField(RUN_PARTITION, T.StringType())])
        return self.spark.read.schema(with_run).parquet(f"{self.location(layer, name)}/data")

    def row_count(self, layer: str, name: str) -> DataFrame:
        """One row ``(layer, table_name, row_count)``, computed lazily."""
        return (self.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                        F.col("row_count").cast("bigint")))

    def row_counts(self, tables: Sequence[tuple[str, str]]) -> DataFrame:
        """Row counts of several tables as one DataFrame ``(layer, table_name, row_count)``."""
        frames = [self.row_count(layer, name) for layer, name in tables]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def preview(self, layer: str, name: str, n: int = 10) -> DataFrame:
        return preview(self.read(layer, name), n)

    # -- catalog tables ---------------------------------------------------------------------------
    def _register(self, layer: str, name: str) -> None:
        if not self.register_views:
            return
        current = self._current(layer, name)
        if current is None:
            return
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")
        table, columns = f"`{layer}`.`{name}`", T.StructType.fromJson(_json(current.schema_json)).fields
        location = current.snapshot
        if current.kind != "snapshot":
            columns, location = [*columns, T.StructField(RUN_PARTITION, T.StringType())], f"{self.location(layer, name)}/data"
        known = {}
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType == "VIEW":
                self.spark.sql(f"DROP VIEW {table}")
            else:
                # the catalog's own columns: reading the table's schema would list all its files
                known = {c.col_name: c.data_type for c in self.spark.sql(f"DESCRIBE TABLE {table}").collect()}
        wanted = {f.name: f.dataType.simpleString() for f in columns}
        if not known or any(wanted.get(column) != dtype for column, dtype in known.items()):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # an external table: its data stays
            self.spark.sql(f"CREATE TABLE {table} ({_ddl(columns)}) USING parquet LOCATION '{location}'")
            return
        if added := [f for f in columns if f.name not in known]:
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl(added)})")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")  # queries list the files anew from here on
        self.spark.catalog.refreshByPath(location)  # and so does a cached table

    def register_all(self, tables: Sequence[tuple[str, str]]) -> None:
        for layer, name in tables:
            self._register(layer, name)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of ``df`` (all rows when it has fewer); ``n = 0`` gives none."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.limit(n)


def _json(text: str):
    import json

    return json.loads(text)


def _ddl(fields: Iterable[T.StructField]) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields)


def _widen(base: T.StructType, extra: T.StructType, table: str) -> T.StructType:
    """``base`` with the columns of ``extra`` that it lacks; a column that both have must keep its type."""
    known = {f.name: f.dataType.simpleString() for f in base.fields}
    for f in extra.fields:
        if known.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString():
            raise ClashingType(table, f.name, known[f.name], f.dataType.simpleString())
    return T.StructType(list(base.fields) + [T.StructField(f.name, f.dataType, True) for f in extra.fields if f.name not in known])

"""Tables kept in parts, such as one per month, of which a refresh rewrites only some.

Each refresh writes its parts into a new folder and then one manifest that names the folder of every part. Unchanged parts
keep the folder they have. Until the manifest is there, readers see the table as it was, so a failed refresh harms nothing.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.parsing import utc_literal
from refinery.sources.tables import TableStore

_PART = "__part"
_MANIFEST = "seq long, part string, folder string, run_id string, schema_json string, as_of long, loaded_until long"


class PartedTable:
    """One table in parts in a :class:`TableStore`."""

    def __init__(self, store: TableStore, layer: str, name: str):
        self.spark = store.spark
        self.root = store.location(layer, name)

    def parts(self) -> DataFrame:
        """The current parts: ``part``, its ``folder``, the ``run_id`` that wrote it, and what the last refresh had seen."""
        try:
            manifests = self.spark.read.schema(_MANIFEST).json(f"{self.root}/manifests")
        except AnalysisException:
            return self.spark.createDataFrame([], _MANIFEST)
        newest = manifests.agg(F.max("seq")).first()[0]
        return manifests.where(F.col("seq") == F.lit(newest))

    def last_refresh(self) -> Row | None:
        """``as_of`` and ``loaded_until`` of the last refresh in microseconds (UTC), or nothing before the first."""
        return self.parts().select("as_of", "loaded_until").first()

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of some parts, or of all."""
        known = self.parts().collect()
        if not known:
            raise LookupError(f"no table in {self.root}")
        schema = T.StructType.fromJson(json.loads(known[0].schema_json))
        folders = [r.folder for r in known if r.folder and (parts is None or r.part in parts)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def refresh(self, rows: DataFrame, by: Column, parts: Sequence[str], run_id: str, as_of: datetime, loaded_until: int) -> None:
        """Replace the given parts by ``rows``, which ``by`` deals to them; parts without rows go.

        ``loaded_until`` is the latest load time of the data behind this refresh, in microseconds.
        """
        folder = f"{self.root}/parts/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.withColumn(_PART, by.cast("string")).repartition(_PART).write.partitionBy(_PART).parquet(folder)
        # Which parts have rows is read off the written folders.
        written = {r[0] for r in self.spark.read.parquet(folder).select(F.col(_PART).cast("string")).distinct().collect()} if parts else set()
        kept = self.parts().where(~F.col("part").isin(list(parts))).select("part", "folder", "run_id")
        new = self.spark.createDataFrame([(p, f"{folder}/{_PART}={p}", run_id) for p in sorted(written)], "part string, folder string, run_id string")
        stamp = {"schema_json": F.lit(rows.schema.json()), "as_of": F.unix_micros(utc_literal(as_of)), "loaded_until": F.lit(loaded_until)}
        (kept.union(new).withColumns({"seq": F.lit(time.time_ns()), **stamp}).select(*[c.split()[0] for c in _MANIFEST.split(", ")])
         .coalesce(1).write.mode("append").json(f"{self.root}/manifests"))

"""refinery: turn raw manufacturing-quality file deliveries into trusted reporting tables on Spark.

Layers
------
* bronze  - landing CSV files ingested incrementally, business columns kept as delivered text,
            plus ``source_file`` and ``ingest_ts`` lineage (:mod:`refinery.sources.landing`).
* silver  - typed, rule-checked tables; rejected rows go to append-only quarantine tables with the
            first rule they failed (:mod:`refinery.plans.silver`).
* gold    - dimensions, two facts sharing the batch header, and the daily OOS KPI
            (:mod:`refinery.plans.gold`).

Everything is expressed with the DataFrame API so Catalyst and AQE plan the joins, shuffles and
aggregations; no Python runs per row on the batch paths.
"""

__version__ = "0.1.0"

from refinery.operators.quality import NotFuture, NotNull, References, Unique, split, tag, union_rejects
from refinery.plans.context import RunContext
from refinery.sources.tables import TableStore

__all__ = ["NotFuture", "NotNull", "References", "RunContext", "TableStore", "Unique", "split",
           "tag", "union_rejects"]

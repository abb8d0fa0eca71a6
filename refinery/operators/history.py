"""Versions of a record: what was delivered for each key over time, and from when to when it held.

Comparing each row with the one before it would need all rows of a key in one task. Instead, a key's rows are compared load
day by load day. Only one row per key and day, its first and last content, links the days, so a key that holds a large share
of all rows is still spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.parsing import utc_date

_DAY, _CONTENT, _ORDER = "__load_day", "__content", "__order"


def versions(df: DataFrame, key: str, content: Sequence[str], loaded: str = "ingest_ts", then_by: Sequence[str] = ("source_file",)) -> DataFrame:
    """One row per version of each key: ``key``, ``version``, the content columns, ``valid_from``, ``valid_to``, ``is_current``.

    A key's rows are ordered by ``loaded``, ``then_by`` and the content itself (NULL first). A version starts at the first row
    and wherever the content differs from the row before; NULL equals NULL. Rows without key have no version.
    """
    by_day = [key, _DAY]
    rows = df.where(F.col(key).isNotNull()).select(
        key, utc_date(loaded).alias(_DAY), F.struct(*content).alias(_CONTENT), F.struct(loaded, *then_by, *content).alias(_ORDER)
    )
    # The content that held when each day began.
    days = rows.groupBy(*by_day).agg(F.max(_ORDER).alias("last"))
    before = F.lag("last").over(Window.partitionBy(key).orderBy(_DAY))
    days = days.select(*by_day, F.when(before.isNotNull(), F.struct(*[before[c].alias(c) for c in content])).alias("held"))
    inside = Window.partitionBy(*by_day).orderBy(_ORDER)
    previous = F.coalesce(F.lag(_CONTENT).over(inside), F.col("held"))
    starts = rows.join(days, by_day).withColumn("previous", previous).where(~F.col(_CONTENT).eqNullSafe(F.col("previous")))
    starts = starts.select(*by_day, _CONTENT, _ORDER, F.col(f"{_ORDER}.{loaded}").alias("valid_from"))

    # How many versions came before each day, and when the next one after it starts.
    counts = starts.groupBy(*by_day).agg(F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("first"))
    ordered = Window.partitionBy(key).orderBy(_DAY)
    earlier = F.coalesce(F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(*by_day, earlier.alias("earlier"), F.lead("first").over(ordered).alias("next"))
    valid_to = F.coalesce(F.lead("valid_from").over(inside), F.col("next"))
    numbered = starts.join(counts, by_day).select(
        key, (F.col("earlier") + F.row_number().over(inside)).cast("int").alias("version"), _CONTENT, "valid_from", valid_to.alias("valid_to")
    )
    return numbered.select(key, "version", *[F.col(f"{_CONTENT}.{c}").alias(c) for c in content], "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))

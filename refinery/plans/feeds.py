"""The seven manufacturing feeds: where they land, how they are typed and which rules guard them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from refinery.operators.conform import Conform
from refinery.operators.quality import NotFuture, NotNull, References, Rule, Unique


@dataclass(frozen=True)
class Feed:
    """One delivered feed from landing file to silver.

    ``required`` must be non-NULL; ``unique_key`` allows one row per key (first loaded wins);
    ``time_column`` must not lie after ``as_of``; ``reference`` is ``(column, parent feed)`` whose
    non-NULL values must exist among the parent's clean keys. Rules run in that order.
    """

    name: str
    raw_table: str
    glob: str
    conform: Conform
    required: tuple[str, ...]
    quarantine_table: str
    silver_table: str | None = None
    unique_key: tuple[str, ...] = ()
    time_column: str | None = None
    reference: tuple[str, str] | None = None
    key_columns: tuple[str, ...] = ()

    def rules(self, as_of: datetime, parent: DataFrame | None = None) -> list[Rule]:
        rules: list[Rule] = [NotNull(self.required)]
        if self.unique_key:
            rules.append(Unique(self.unique_key))
        if self.time_column:
            rules.append(NotFuture(self.time_column, as_of))
        if self.reference:
            if parent is None:
                raise ValueError(f"feed {self.name} needs its parent {self.reference[1]} to check references")
            column, parent_feed = self.reference
            rules.append(References(column, parent, FEEDS[parent_feed].required[0]))
        return rules


SITE = Feed(
    name="site", raw_table="dim_site_raw", glob="dim_site*",
    conform=Conform(text=("site_id",)), required=("site_id",),
    silver_table="dim_site_sl", quarantine_table="dq_quarantine_dim_site",
    key_columns=("site_id",),
)
EQUIPMENT = Feed(
    name="equipment", raw_table="dim_equipment_raw", glob="dim_equipment*",
    conform=Conform(text=("equipment_id", "site_id")), required=("equipment_id",),
    unique_key=("equipment_id",), reference=("site_id", "site"),
    silver_table="dim_equipment_sl", quarantine_table="dq_quarantine_dim_equipment",
    key_columns=("equipment_id", "site_id"),
)
PRODUCT_MASTER = Feed(
    name="product_master", raw_table="dim_product_master_raw", glob="dim_product_master*",
    conform=Conform(text=("product_id",)), required=("product_id",), unique_key=("product_id",),
    quarantine_table="dq_quarantine_dim_product_master", key_columns=("product_id",),
)
PRODUCT_ATTRIBUTES = Feed(
    name="product_attributes", raw_table="dim_product_attributes_raw", glob="dim_product_attributes*",
    conform=Conform(text=("product_id",)), required=("product_id",), unique_key=("product_id",),
    quarantine_table="dq_quarantine_dim_product_attributes", key_columns=("product_id",),
)
BATCH_HEADER = Feed(
    name="batch_header", raw_table="batch_header_raw", glob="batch_header*",
    conform=Conform(text=("batch_id",)), required=("batch_id",), unique_key=("batch_id",),
    silver_table="batch_header_sl", quarantine_table="dq_quarantine_batch_header",
    key_columns=("batch_id", "site_id", "product_id", "equipment_id"),
)
EVENTS = Feed(
    name="events", raw_table="fact_events_src_raw", glob="fact_events_src*",
    conform=Conform(text=("batch_id", "event_type"), timestamps=("event_time",),
                    doubles=("event_value", "qty", "amount")),
    required=("batch_id", "event_type", "event_time"),
    unique_key=("batch_id", "event_type", "event_time"), time_column="event_time",
    reference=("batch_id", "batch_header"),
    silver_table="fact_events_src_sl", quarantine_table="dq_quarantine_fact_events_src",
    key_columns=("batch_id",),
)
QC_TESTS = Feed(
    name="qc_tests", raw_table="fact_qc_tests_src_raw", glob="fact_qc_tests_src*",
    conform=Conform(text=("batch_id", "test_name"), timestamps=("test_time",),
                    doubles=("test_value", "result_value", "upper_limit", "lower_limit")),
    required=("batch_id", "test_name", "test_time"),
    unique_key=("batch_id", "test_name", "test_time"), time_column="test_time",
    reference=("batch_id", "batch_header"),
    silver_table="fact_qc_tests_src_sl", quarantine_table="dq_quarantine_fact_qc_tests_src",
    key_columns=("batch_id",),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (SITE, EQUIPMENT, PRODUCT_MASTER, PRODUCT_ATTRIBUTES,
                                              BATCH_HEADER, EVENTS, QC_TESTS)}

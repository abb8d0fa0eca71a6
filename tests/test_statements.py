"""Every standard query equals its SQL statement over the same raw tables."""

from __future__ import annotations

import pytest

from refinery.plans import checks, layers
from refinery.plans import statements as S
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (checks.standardized_events, S.STANDARDIZED_EVENTS_SQL),
    (checks.standardized_qc_tests, S.STANDARDIZED_QC_TESTS_SQL),
    (checks.events_not_null_check, S.EVENTS_NOT_NULL_SQL),
    (checks.events_not_future_check, S.EVENTS_NOT_FUTURE_SQL),
    (checks.events_batch_reference_check, S.EVENTS_REFERENCE_SQL),
    (checks.equipment_site_reference_check, S.EQUIPMENT_SITE_REFERENCE_SQL),
    (checks.event_key_survivors, S.EVENT_KEY_SURVIVORS_SQL),
    (checks.tagged_events, S.EVENT_RULE_CHAIN_SQL),
    (checks.combined_fact_rejects, S.COMBINED_FACT_REJECTS_SQL),
    (layers.silver_sites, S.SILVER_SITES_SQL),
    (layers.silver_equipment, S.SILVER_EQUIPMENT_SQL),
    (layers.equipment_rejects, S.EQUIPMENT_REJECTS_SQL),
    (layers.silver_product_master, S.SILVER_PRODUCT_MASTER_SQL),
    (layers.product_master_rejects, S.PRODUCT_MASTER_REJECTS_SQL),
    (layers.silver_product_attributes, S.SILVER_PRODUCT_ATTRIBUTES_SQL),
    (layers.product_dimension_table, S.PRODUCT_DIMENSION_SQL),
    (layers.raw_product_dimension, S.RAW_PRODUCT_DIMENSION_SQL),
    (layers.silver_batch_headers, S.SILVER_BATCH_HEADERS_SQL),
    (layers.batch_header_rejects, S.BATCH_HEADER_REJECTS_SQL),
    (layers.silver_events, S.SILVER_EVENTS_SQL),
    (layers.event_rejects, S.EVENT_REJECTS_SQL),
    (layers.silver_qc_tests, S.SILVER_QC_TESTS_SQL),
    (layers.qc_test_rejects, S.QC_TEST_REJECTS_SQL),
    (layers.event_quarantine_after_retry, S.EVENT_QUARANTINE_AFTER_RETRY_SQL),
    (layers.quarantine_add_column, S.QUARANTINE_ADD_COLUMN_SQL),
    (layers.gold_dimension_counts, S.GOLD_DIMENSION_COUNTS_SQL),
    (layers.gold_quality_event_fact, S.GOLD_EVENT_FACT_SQL),
    (layers.gold_qc_test_fact, S.GOLD_QC_FACT_SQL),
    (layers.gold_daily_oos_kpi, S.GOLD_DAILY_OOS_KPI_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_statement(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), duck(scale), sql)

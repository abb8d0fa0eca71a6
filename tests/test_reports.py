"""Each operational report equals its SQL statement over the same raw tables."""

from __future__ import annotations

import pytest

from refinery.plans import reports as R
from refinery.plans import statements as S
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (R.reject_summary, S.REJECT_SUMMARY_SQL),
    (R.rejects_by_source_file, S.REJECTS_BY_SOURCE_FILE_SQL),
    (R.duplicate_event_keys, S.DUPLICATE_EVENT_KEYS_SQL),
    (R.orphan_batch_refs, S.ORPHAN_BATCH_REFS_SQL),
    (R.late_arrivals_by_day, S.LATE_ARRIVALS_BY_DAY_SQL),
    (R.events_daily_by_type, S.EVENTS_DAILY_BY_TYPE_SQL),
    (R.qc_out_of_limits, S.QC_OUT_OF_LIMITS_SQL),
    (R.batch_activity_counts, S.BATCH_ACTIVITY_COUNTS_SQL),
    (R.equipment_batch_counts, S.EQUIPMENT_BATCH_COUNTS_SQL),
    (R.product_coverage_gaps, S.PRODUCT_COVERAGE_GAPS_SQL),
    (R.kpi_daily_oos_named, S.KPI_DAILY_OOS_NAMED_SQL),
    (R.kpi_oos_by_site_month, S.KPI_OOS_BY_SITE_MONTH_SQL),
    (R.header_reference_gaps, S.HEADER_REFERENCE_GAPS_SQL),
    (R.oos_vs_qc_failures, S.OOS_VS_QC_FAILURES_SQL),
    (R.kpi_late_data_restatement, S.KPI_LATE_DATA_RESTATEMENT_SQL),
    (R.oos_rate_by_equipment, S.OOS_RATE_BY_EQUIPMENT_SQL),
    (R.rejects_by_load_day, S.REJECTS_BY_LOAD_DAY_SQL),
    (R.qc_failure_rate_by_test, S.QC_FAILURE_RATE_BY_TEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_report_matches_statement(spark, scale, report, sql):
    assert_same_rows(report(spark, data_dir(scale)), duck(scale), sql)


def test_restatement_only_grows(spark):
    rows = R.kpi_late_data_restatement(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.change > 0 for r in rows)


def test_reject_summary_balances(spark):
    for r in R.reject_summary(spark, data_dir("odd")).groupBy("feed", "input_rows", "clean_rows").sum("rejected").collect():
        assert r.input_rows == r.clean_rows + r["sum(rejected)"]


def test_distinct_counts_see_rows_of_repeated_keys_only(spark, tmp_path):
    rows = [(f"B{i % 100}", "OOS", "2024-01-01 08:00:00", str(i), f"f{i}") for i in range(103)] + [(None, "OOS", "2024-01-01 08:00:00", "1", "f")] * 2
    names = "batch_id string, event_type string, event_time string, event_value string, source_file string"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "fact_events_src_raw.parquet"))
    found = R.duplicate_event_keys(spark, str(tmp_path))
    assert sorted((r.batch_id, r.n_rows, r.n_files, r.n_values, r.conflicting) for r in found.collect()) == [(f"B{i}", 2, 2, 2, True) for i in range(3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.index("Expand") < plan.index("Join LeftSemi")  # inputs stand below what reads them

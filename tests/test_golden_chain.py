"""A small hand-built delivery with every kind of defect, run through the silver and gold steps.

All rows are made up for the test. ``src_seq`` orders the rows; it plays the role of the load order
(``ingest_ts``) and is dropped from the fact joins.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from refinery.operators.quality import DQ_RULE, NotFuture, NotNull, References, Unique, check, split, tag, union_rejects
from refinery.plans import gold
from refinery.plans.feeds import BATCH_HEADER, EQUIPMENT, EVENTS, PRODUCT_ATTRIBUTES, PRODUCT_MASTER, QC_TESTS, SITE
from refinery.plans.silver import clean_feed, product_dimension, tag_feed

AS_OF = datetime(2024, 6, 1, tzinfo=timezone.utc)
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def frame(spark, columns, rows):
    """Rows plus load lineage: row i was loaded at T0 + i minutes from file f<i>."""
    data = [(*r, f"f{r[-1]:03d}", T0 + timedelta(minutes=r[-1])) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns[:-1])
                                 + ", src_seq int, source_file string, ingest_ts timestamp")


def outcome(tagged):
    return {r.src_seq: r[DQ_RULE] for r in tagged.select("src_seq", DQ_RULE).collect()}


@pytest.fixture(scope="module")
def delivery(spark):
    sites = frame(spark, ["site_id", "site_name", "src_seq"],
                  [("S1", "North", 1), ("S2", "South", 2), ("S2", "South annex", 3), (None, "Nowhere", 4)])
    equipment = frame(spark, ["equipment_id", "site_id", "src_seq"],
                      [("E1", "S1", 1), ("E1", "S2", 2), ("E2", "S2", 3), ("E3", None, 4), ("E4", "S9", 5),
                       (None, "S1", 6), ("E5", "S9", 7), ("E5", "S1", 8)])
    master = frame(spark, ["product_id", "product_name", "dosage_form", "src_seq"],
                   [("P1", "Alpha", "tablet", 1), ("P1", "Alpha v2", "tablet", 2), ("P2", "Beta", "capsule", 3),
                    (None, "Ghost", "tablet", 4)])
    attributes = frame(spark, ["product_id", "strength", "container", "src_seq"],
                       [("P1", "10mg", "bottle", 1), ("P1", "20mg", "blister", 2), ("P3", "5mg", "vial", 3),
                        (None, "1mg", "vial", 4)])
    headers = frame(spark, ["batch_id", "site_id", "product_id", "src_seq"],
                    [("B1", "S1", "P1", 1), ("B1", "S2", "P2", 2), ("B2", "S2", "P2", 3), ("B3", None, "P9", 4),
                     (None, "S1", "P1", 5)])
    events = frame(spark, ["batch_id", "event_type", "event_time", "event_value", "src_seq"], [
        ("B1", "OOS", "2024-03-01 08:00:00", "1.5", 1), ("B1", "OOS", "2024-03-01T08:00:00", "9.9", 2),
        ("B1", "OOS", "2024-03-01 23:59:59", "oops", 3), ("B1", "OOS", "2024-03-02 00:00:00", "2.0", 4),
        ("B2", "oos", "2024-03-01 09:00:00", "3.0", 5), ("B3", "OOS", "2024-03-01 10:00:00", "4.0", 6),
        ("B2", "OOS", "2024-06-01 00:00:00", "5.0", 7), ("B2", "OOS", "2024-06-01 00:00:01", "6.0", 8),
        ("B9", "OOS", "2024-03-01 11:00:00", "7.0", 9), ("B9", "OOS", "2999-01-01 00:00:00", "8.0", 10),
        ("B2", "OOS", "not-a-time", "9.0", 11), ("B2", None, "2024-03-01 12:00:00", "1.0", 12)])
    tests = frame(spark, ["batch_id", "test_name", "test_time", "result_value", "lower_limit", "upper_limit",
                          "src_seq"], [
        ("B1", "assay", "2024-03-01 08:00:00", "99.0", "95", "105", 1),
        ("B1", "assay", "2024-03-01 08:00:00", "98.0", "95", "105", 2),
        ("B2", "assay", "2024-03-01 09:00:00", "120.0", "95", "105", 3),
        ("B2", None, "2024-03-01 09:00:00", "7.0", "6", "8", 4),
        ("B2", "ph", "2999-01-01 00:00:00", "7.0", "6", "8", 5),
        ("B9", "ph", "2024-03-01 09:00:00", "7.0", "6", "8", 6)])
    return dict(sites=sites, equipment=equipment, master=master, attributes=attributes, headers=headers,
                events=events, tests=tests)


def test_each_row_gets_its_first_failed_rule(delivery):
    d = delivery
    assert outcome(tag_feed(SITE, d["sites"], AS_OF)) == {1: None, 2: None, 3: None, 4: "not_null"}
    assert outcome(tag_feed(EQUIPMENT, d["equipment"], AS_OF, d["sites"])) == {
        1: None, 2: "duplicate", 3: None, 4: None, 5: "orphan", 6: "not_null", 7: "orphan", 8: "duplicate"}
    assert outcome(tag_feed(PRODUCT_MASTER, d["master"], AS_OF)) == {1: None, 2: "duplicate", 3: None, 4: "not_null"}
    assert outcome(tag_feed(PRODUCT_ATTRIBUTES, d["attributes"], AS_OF)) == {
        1: None, 2: "duplicate", 3: None, 4: "not_null"}
    assert outcome(tag_feed(BATCH_HEADER, d["headers"], AS_OF)) == {
        1: None, 2: "duplicate", 3: None, 4: None, 5: "not_null"}
    assert outcome(tag_feed(EVENTS, d["events"], AS_OF, d["headers"])) == {
        1: None, 2: "duplicate", 3: None, 4: None, 5: None, 6: None, 7: None, 8: "future", 9: "orphan",
        10: "future", 11: "not_null", 12: "not_null"}
    assert outcome(tag_feed(QC_TESTS, d["tests"], AS_OF, d["headers"])) == {
        1: None, 2: "duplicate", 3: None, 4: "not_null", 5: "future", 6: "orphan"}


def test_bad_measure_stays_as_null(delivery):
    clean, _ = clean_feed(EVENTS, delivery["events"], AS_OF, delivery["headers"])
    values = {r.src_seq: r.event_value for r in clean.collect()}
    assert values[3] is None and values[1] == 1.5


def test_product_dimension_cleaned_and_raw(delivery):
    master, _ = clean_feed(PRODUCT_MASTER, delivery["master"], AS_OF)
    attributes, _ = clean_feed(PRODUCT_ATTRIBUTES, delivery["attributes"], AS_OF)
    cleaned = {(r.product_id, r.strength) for r in product_dimension(master, attributes, AS_OF).collect()}
    assert cleaned == {("P1", "10mg"), ("P2", None)}
    assert product_dimension(delivery["master"], delivery["attributes"], AS_OF).count() == 6


def test_facts_and_kpi(delivery):
    headers, _ = clean_feed(BATCH_HEADER, delivery["headers"], AS_OF)
    events, _ = clean_feed(EVENTS, delivery["events"], AS_OF, delivery["headers"])
    tests, _ = clean_feed(QC_TESTS, delivery["tests"], AS_OF, delivery["headers"])
    fact = gold.quality_event_fact(headers, events.drop("src_seq"))
    assert fact.count() == 6
    assert gold.qc_test_fact(headers, tests.drop("src_seq")).count() == 2
    kpi = {(r.event_date, r.site_id, r.product_id): r.oos_count for r in gold.daily_oos_kpi(fact).collect()}
    assert kpi == {(date(2024, 3, 1), "S1", "P1"): 2, (date(2024, 3, 1), None, "P9"): 1,
                   (date(2024, 3, 2), "S1", "P1"): 1, (date(2024, 6, 1), "S2", "P2"): 1}


def test_fact_refuses_shared_columns(delivery):
    headers, _ = clean_feed(BATCH_HEADER, delivery["headers"], AS_OF)
    events, _ = clean_feed(EVENTS, delivery["events"], AS_OF, delivery["headers"])
    with pytest.raises(ValueError, match="src_seq"):
        gold.quality_event_fact(headers, events)


def test_properties_of_the_chain(delivery, spark):
    d = delivery
    tagged = tag_feed(EVENTS, d["events"], AS_OF, d["headers"])
    clean, rejects = split(tagged)
    assert clean.count() + rejects.count() == d["events"].count()
    again = tag_feed(EVENTS, clean, AS_OF, d["headers"])
    assert again.where(f"{DQ_RULE} IS NOT NULL").count() == 0
    with pytest.raises(ValueError):
        NotNull([])


def test_unique_treats_null_keys_as_one_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("a", 4), ("b", 5)], "k string, o int")
    got = {r.o: r[DQ_RULE] for r in tag(df, [Unique(["k"], order_by=["o"])]).collect()}
    assert got == {1: None, 2: "duplicate", 3: None, 4: "duplicate", 5: None}


def test_unique_keeps_exactly_one_of_identical_copies(spark):
    shuffled = spark.createDataFrame([("k", 1)] * 50 + [("j", 1)] * 3, "k string, o int").repartition(4)
    clean, rejects = split(tag(shuffled, [Unique(["k"], order_by=["o"])], stable_input=False))
    assert sorted(r.k for r in clean.collect()) == ["j", "k"]
    assert rejects.count() == 51


def test_unique_on_files_keeps_exactly_one_copy_across_files(spark, tmp_path):
    rows = spark.createDataFrame([("k", 1)] * 50 + [("j", 1)] * 3, "k string, o int")
    rows.repartition(5).write.parquet(str(tmp_path / "copies"))
    clean, rejects = split(tag(spark.read.parquet(str(tmp_path / "copies")), [Unique(["k"], order_by=["o"])]))
    assert sorted(r.k for r in clean.collect()) == ["j", "k"]
    assert rejects.count() == 51


def test_references_never_multiply_rows(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,)], "p string")
    parent = spark.createDataFrame([("a",), ("a",), ("a",)], "p string")
    out = tag(child, [References("p", parent)])
    assert {r.p: r[DQ_RULE] for r in out.collect()} == {"a": None, "b": "orphan", None: None}


def test_union_rejects_by_name(spark):
    a = spark.createDataFrame([("x", "not_null"), ("x", "not_null")], "batch_id string, dq_rule string")
    b = spark.createDataFrame([("t1", "orphan")], "test_name string, dq_rule string")
    assert union_rejects(a) is a
    out = union_rejects(a, b)
    assert out.columns == ["batch_id", "dq_rule", "test_name"]
    assert Counter(tuple(r) for r in out.collect()) == Counter(
        [("x", "not_null", None), ("x", "not_null", None), (None, "orphan", "t1")])
    with pytest.raises(ValueError):
        union_rejects()


def test_not_future_judges_a_parsed_copy(spark):
    df = spark.createDataFrame([("2024-06-01 00:00:00",), ("2024-06-01T00:00:01",), ("junk",), (None,)], "t string")
    out = {r.t: r.passed for r in check(df, NotFuture("t", AS_OF)).collect()}
    assert out == {"2024-06-01 00:00:00": True, "2024-06-01T00:00:01": False, "junk": True, None: True}

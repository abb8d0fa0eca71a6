"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from refinery.plans import estimates as E
from refinery.plans import statements as S
from tests.conftest import data_dir, duck

SCALES = ["sf0.01", "odd"]


def _rank_ok(values, estimate, q, tolerance=0.01):
    """The estimate is one of the values and its rank range meets q*n within tolerance*n."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, estimate), bisect.bisect_right(values, estimate)
    assert lo < hi, f"{estimate} is not one of the values"
    return lo - tolerance * n <= q * n <= hi + tolerance * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_batches_per_day(spark, scale):
    exact = dict(duck(scale).execute(f"""WITH {S.STD_EVENTS}
        SELECT {S._utc_date('event_time')}, count(DISTINCT batch_id) FROM std_events
        WHERE batch_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1""").fetchall())
    rows = E.distinct_batches_per_day(spark, data_dir(scale)).collect()
    assert {r.event_date for r in rows} == set(exact)
    errors = [abs(r.batches_est - exact[r.event_date]) / exact[r.event_date] for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_event_value_quantiles(spark, scale):
    values = defaultdict(list)
    for t, v in duck(scale).execute(f"""{S.EVENTS_WITH} SELECT event_type, event_value FROM tagged_events
                                        WHERE dq_rule IS NULL AND event_value IS NOT NULL""").fetchall():
        values[t].append(v)
    rows = E.event_value_quantiles(spark, data_dir(scale)).collect()
    assert {r.event_type for r in rows} == set(values)
    for r in rows:
        assert r.n == len(values[r.event_type])
        assert _rank_ok(values[r.event_type], r.p50, 0.5) and _rank_ok(values[r.event_type], r.p95, 0.95)


@pytest.mark.parametrize("scale", SCALES)
def test_qc_result_quantiles(spark, scale):
    values = defaultdict(list)
    for t, v in duck(scale).execute(f"""{S.QC_WITH} SELECT test_name, result_value FROM tagged_qc
                                        WHERE dq_rule IS NULL AND result_value IS NOT NULL""").fetchall():
        values[t].append(v)
    rows = E.qc_result_quantiles(spark, data_dir(scale)).collect()
    assert {r.test_name for r in rows} == set(values)
    for r in rows:
        v = values[r.test_name]
        assert r.n == len(v)
        assert _rank_ok(v, r.p05, 0.05) and _rank_ok(v, r.p50, 0.5) and _rank_ok(v, r.p95, 0.95)


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_rate_by_feed(spark, scale):
    con = duck(scale)
    rows = {r.feed: r for r in E.duplicate_rate_by_feed(spark, data_dir(scale)).collect()}
    assert set(rows) == set(E.RAW_KEYS)
    for feed, keys in E.RAW_KEYS.items():
        where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        n, distinct = con.execute(f"SELECT count(*), count(DISTINCT ({', '.join(keys)})) FROM {feed} WHERE {where}").fetchall()[0]
        assert rows[feed].rows == n
        assert abs(rows[feed].keys_est - distinct) <= 0.02 * distinct
        assert abs(rows[feed].dup_rate_est - (1 - distinct / n)) <= 0.02


@pytest.mark.parametrize("scale", SCALES)
def test_top_event_batches(spark, scale):
    counts = dict(duck(scale).execute(f"""{S.EVENTS_WITH} SELECT batch_id, count(*) FROM tagged_events
                                          WHERE dq_rule IS NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    rows = E.top_event_batches(spark, data_dir(scale)).collect()
    assert len(rows) <= 20
    listed = {r.batch_id: r.events_est for r in rows}
    assert all(b in listed for b, c in counts.items() if c > 0.01 * total)
    for b, est in listed.items():
        assert counts[b] >= 0.005 * total and abs(est - counts[b]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_lag_quantiles(spark, scale):
    lags = defaultdict(list)
    for d, lag in duck(scale).execute(f"""WITH {S.STD_EVENTS}
        SELECT {S._utc_date('ingest_ts')}, (epoch_us(ingest_ts) - epoch_us(event_time)) / 3600000000.0 FROM std_events
        WHERE event_time IS NOT NULL AND event_time <= {S.AS_OF}""").fetchall():
        lags[d].append(lag)
    rows = E.arrival_lag_quantiles(spark, data_dir(scale)).collect()
    assert {r.load_date for r in rows} == set(lags)
    for r in rows:
        v = lags[r.load_date]
        assert r.n == len(v)
        def nearest(x):
            return min(v, key=lambda y: abs(y - x))
        assert _rank_ok(v, nearest(r.p50_hours), 0.5) and _rank_ok(v, nearest(r.p99_hours), 0.99)

"""Repeated strings against a count of every string, and the merge of runs against sorting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from refinery.llm import repeated_strings as rs


def plainly_repeated(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[p : p + length] for d in data for p in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        spans = []
        for k, flag in enumerate(gone):
            if flag and (not k or not gone[k - 1]):
                spans.append([k, k])
            if flag:
                spans[-1][1] = k + 1
        yield len(d), [tuple(span) for span in spans], hashlib.sha256(bytes(b for b, flag in zip(d, gone, strict=True) if not flag)).hexdigest()


def made_up_texts():
    rng = random.Random(4)

    def fresh(n):
        return "".join(rng.choice("abcdé \0") for _ in range(n))

    passage, tail = fresh(150), fresh(90)
    texts = [None, "", "short", "short", fresh(64), "a" * 500, "ab" * 300, fresh(900), "a" * 63, passage, passage]
    for _ in range(40):
        start = rng.randrange(60)
        texts.append(fresh(rng.randrange(90)) + passage[start : start + rng.randrange(50, 110)] + fresh(rng.randrange(60)) + tail[rng.randrange(25) :])
    own = fresh(70)
    texts += [own + "x" + own, fresh(300) + own[:66], texts[-1], texts[7][:400] + "é" + texts[7][400:]]
    return texts


@pytest.mark.parametrize("small", [False, True])
def test_spans_equal_brute_force(spark, monkeypatch, small):
    if small:  # many pieces, runs and ranges
        for name, value in {"_CHUNK_BYTES": 200, "_RUN_SUFFIXES": 7, "_RANGE_SUFFIXES": 20}.items():
            monkeypatch.setattr(rs, name, value)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, place string")
    rows = {r.doc_id: r for r in rs.repeated_strings(docs, length=64).collect()}
    assert len(rows) == len(texts)
    for k, wanted in enumerate(plainly_repeated(texts, 64)):
        assert (rows[k].n_bytes, [tuple(span) for span in rows[k].spans], rows[k].kept_sha256) == wanted


def test_an_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "z" * 100), (None, None)], "doc_id long, text string")
    assert sorted(len(r.spans) for r in rs.repeated_strings(docs, length=64).collect()) == [0, 1]
    assert rs.repeated_strings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("runs", [1, 2, 5])
def test_merging_runs_equals_sorting(runs):
    rng = random.Random(runs)
    suffixes = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(200)]

    def coded(numbers):
        before = b""
        for k in sorted(numbers, key=lambda k: suffixes[k]):
            common = rs.shared_bytes(before, suffixes[k])
            yield common, suffixes[k][common:], k
            before = suffixes[k]

    merged = list(rs.merge([coded(range(k, 200, runs)) for k in range(runs)]))
    order = [suffixes[k] for _, k in merged]
    assert order == sorted(suffixes)
    assert [common for common, _ in merged] == [rs.shared_bytes(a, b) for a, b in zip([b"", *order], order, strict=False)]

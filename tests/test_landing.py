"""Landing ingestion on small made-up CSV deliveries: binding by name, widening, rescue, reruns."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import types as T

from refinery.sources.landing import (
    LandingFeed, LandingIngestion, SchemaStore, apply_declared_types, file_headers, infer_feed_schema, read_landing_files)
from refinery.sources.tables import TableStore


def write(folder, name, text, mtime=None):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def setup(spark):
    root = tempfile.mkdtemp(prefix="refinery-landing-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(root, "tables"))
    return landing, store, LandingIngestion(spark, store, landing, os.path.join(root, "state"))


def rows(store, table, *cols):
    return sorted(tuple(r[c] for c in cols) for r in store.read("bronze", table).collect())


def test_columns_bind_by_header_name_and_table_widens(spark):
    landing, store, job = setup(spark)
    feed = LandingFeed("t_raw", "t_*")
    write(landing, "t_1.csv", "id,a\n007,x\n008, y \n")
    write(landing, "other_1.csv", "id,a\n999,z\n")
    job.run([feed])
    write(landing, "t_2.csv", "b,a,id\n1,p,009\n,,010\n")
    job.run([feed])
    assert rows(store, "t_raw", "id", "a", "b") == [
        ("007", "x", None), ("008", " y ", None), ("009", "p", "1"), ("010", None, None)]
    job.run([feed])
    assert store.read("bronze", "t_raw").count() == 4


def test_late_file_with_old_modification_time_is_loaded(spark):
    landing, store, job = setup(spark)
    feed = LandingFeed("t_raw", "t_*")
    write(landing, "t_1.csv", "id\n1\n", mtime=2_000_000_000)
    job.run([feed])
    write(landing, "t_0.csv", "id\n0\n", mtime=1_000_000_000)
    job.run([feed])
    assert rows(store, "t_raw", "id") == [("0",), ("1",)]
    files = {r.source_file.rsplit("/", 1)[-1] for r in store.read("bronze", "t_raw").collect()}
    assert files == {"t_0.csv", "t_1.csv"}


def test_declared_types_rescue_unfit_cells(spark):
    landing, store, job = setup(spark)
    schema = T.StructType([T.StructField("v", T.DoubleType()), T.StructField("t", T.TimestampType())])
    write(landing, "q_1.csv", 'k,v,t\na,1.5,2024-01-01 00:00:00\nb,<0.05,2024-02-30 10:00:00\nc,,n/a\nd,"1,5",\n')
    job.run([LandingFeed("q_raw", "q_*", schema=schema)])
    got = {r.k: (r.v, r._rescued_data and json.loads(r._rescued_data)) for r in store.read("bronze", "q_raw").collect()}
    assert got == {"a": (1.5, None), "b": (None, {"v": "<0.05", "t": "2024-02-30 10:00:00"}),
                   "c": (None, {"t": "n/a"}), "d": (None, {"v": "1,5"})}


def test_strict_feed_fails_on_new_column(spark):
    landing, store, job = setup(spark)
    feed = LandingFeed("s_raw", "s_*", strict=True)
    write(landing, "s_1.csv", "id\n1\n")
    job.run([feed])
    write(landing, "s_2.csv", "id,extra\n2,x\n")
    try:
        job.run([feed])
    except RuntimeError as exc:
        assert "s_raw" in str(exc)
    else:
        raise AssertionError("a strict feed must reject a new column")


def test_inferred_schema_is_saved_and_reused(spark):
    landing, store, job = setup(spark)
    write(landing, "f_1.csv", "batch_id,n,big,x,d,ts,s,e\n007,1,9999999999,1.5,2024-01-01,2024-01-01T00:00:00,a,\n")
    write(landing, "f_2.csv", "batch_id,n,big,x,d,ts,s,e\n008,-2,1,2,2024-01-02,2024-01-02 00:00:00.5,1,\n")
    schemas = SchemaStore(spark, os.path.join(os.path.dirname(landing), "state"))
    schema, reused = infer_feed_schema(spark, landing, LandingFeed("f_raw", "f_*"), schemas)
    assert not reused
    assert [f.dataType.simpleString() for f in schema.fields] == [
        "string", "int", "bigint", "double", "date", "timestamp", "string", "string", "string", "timestamp"]
    again, reused = infer_feed_schema(spark, landing, LandingFeed("f_raw", "f_*"), schemas)
    assert reused and again == schema


def test_read_landing_files_groups_headers(spark):
    landing, _, _ = setup(spark)
    a = write(landing, "a.csv", "x,y\n1,2\n")
    b = write(landing, "b.csv", "y,x\n3,4\n")
    got = sorted((r.x, r.y) for r in read_landing_files(spark, file_headers(spark, [a, b])).collect())
    assert got == [("1", "2"), ("4", "3")]


def test_apply_declared_types_leaves_text_columns(spark):
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    out = apply_declared_types(df, T.StructType([T.StructField("a", T.IntegerType())]))
    assert out.collect()[0].asDict() == {"a": 1, "b": "x", "_rescued_data": None}


def test_number_before_a_line_break_is_not_plain(spark):
    from refinery.functions.parsing import parse_plain_double

    rows = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [r.n for r in rows.select(parse_plain_double(rows.v).alias("n")).collect()] == [None, 12.0]


def test_deliveries_in_subfolders_are_loaded(spark):
    landing, store, job = setup(spark)
    os.makedirs(os.path.join(landing, "mes", "day=2024-01-01"))
    write(landing, "t_1.csv", "id\n1\n")
    write(os.path.join(landing, "mes", "day=2024-01-01"), "t_1.csv", "id\n2\n")
    job.run([LandingFeed("t_raw", "t_*")])
    assert rows(store, "t_raw", "id") == [("1",), ("2",)]


def test_long_headers_keep_all_columns(spark):
    names = [f"{k}_{'x' * 100_000}" for k in range(12)]
    path = write(tempfile.mkdtemp(prefix="refinery-landing-"), "wide.csv", ",".join(names) + "\n" + ",".join(map(str, range(12))) + "\n")
    (row,) = read_landing_files(spark, file_headers(spark, [path])).collect()
    assert list(row)[:12] == [str(k) for k in range(12)]


def test_cells_beyond_the_header_are_rescued(spark):
    landing, store, job = setup(spark)
    write(landing, "t_1.csv", 'a,b\n1,2\n,"x,y",3,,"say ""hi"", you"\n4\n5,6,\n')
    write(landing, "q_1.csv", "a,b\nn/a,2,3\n")
    typed = T.StructType([T.StructField("a", T.IntegerType())])
    job.run([LandingFeed("t_raw", "t_*"), LandingFeed("q_raw", "q_*", schema=typed)])
    got = {(r.a, r.b): r._rescued_data and json.loads(r._rescued_data) for r in store.read("bronze", "t_raw").collect()}
    assert got == {("1", "2"): None, (None, "x,y"): {"_c2": "3", "_c4": 'say "hi", you'}, ("4", None): None, ("5", "6"): None}
    assert [json.loads(r._rescued_data) for r in store.read("bronze", "q_raw").collect()] == [{"a": "n/a", "_c2": "3"}]


def test_malformed_records_are_kept_whole(spark):
    landing, store, job = setup(spark)
    # made-up records, some deliberately malformed
    good = ['"a","1","two\nlines"', '"b",,"say ""hi"", you"', ",,"]
    bad = ['"c",1,5,"more\ncells"', '"d"', '"e",""', ',,,']
    for name, end in (("t_1.csv", "\n"), ("t_2.csv", "")):
        write(landing, name, "k,v,note\n" + "\n".join(line for pair in zip([*good, '"z","9","last"'], bad, strict=True) for line in pair) + end)
    typed = T.StructType([T.StructField("v", T.IntegerType())])
    job.run([LandingFeed("t_raw", "t_*", whole_records=True), LandingFeed("typed_raw", "t_*", schema=typed, whole_records=True)])
    wanted = [("a", "1", "two\nlines", None), ("b", None, 'say "hi", you', None), (None, None, None, None), ("z", "9", "last", None),
              *[(None, None, None, record) for record in bad]]
    for table, as_typed in (("t_raw", str), ("typed_raw", int)):
        got = [(r.k, r.v, r.note, r._rescued_data) for r in store.read("bronze", table).collect()]
        assert sorted(got, key=repr) == sorted([(k, v and as_typed(v), note, record) for k, v, note, record in wanted] * 2, key=repr)


def test_refused_files_stop_neither_others_nor_later_runs(spark):
    landing, store, job = setup(spark)
    feed = LandingFeed("s_raw", "s_*", header=("id", "v"))
    write(landing, "s_1.csv", "id,v\n1,a\n")
    job.run([feed])
    renamed = write(landing, "s_2.csv", "id,reading\n2,b\n")
    write(landing, "s_3.csv", "v,id\nc,3\n")
    with pytest.raises(RuntimeError, match=r"s_raw: refused.*s_2.csv"):
        job.run([feed])
    assert rows(store, "s_raw", "id", "v") == [("1", "a"), ("3", "c")]
    os.remove(renamed)
    write(landing, "s_4.csv", "id\n4\n")
    again = LandingIngestion(spark, store, landing, job.state_root)
    with pytest.raises(RuntimeError, match="s_4.csv"):
        again.run([feed])
    write(landing, "s_5.csv", "id,v\n2,b\n")
    again.run([feed])
    assert rows(store, "s_raw", "id", "v") == [("1", "a"), ("2", "b"), ("3", "c")]
    assert sorted((r.path.rsplit("/", 1)[-1], r.columns) for r in again.refused_files(feed).collect()) == [("s_2.csv", ["id", "reading"]), ("s_4.csv", ["id"])]


def test_a_batch_goes_on_after_its_file_is_withdrawn(spark):
    landing, store, job = setup(spark)
    feed = LandingFeed("t_raw", "t_*")
    write(landing, "t_1.csv", "id\n1\n")
    gone = write(landing, "t_2.csv", "id\n2\n")
    stored, store.append_run = store.append_run, None  # the batch fails after its files were noted
    with pytest.raises(RuntimeError, match="t_raw"):
        job.run([feed])
    store.append_run = stored
    os.remove(gone)
    job.run([feed])
    assert rows(store, "t_raw", "id") == [("1",)]


def test_files_modified_earlier_count_as_loaded_first(spark):
    landing, store, job = setup(spark)
    for k, name in enumerate(["t_9.csv", "t_1.csv", "t_5.csv"]):
        write(landing, name, f"id\n{k}\n", mtime=1_700_000_000 + k)
    job.run([LandingFeed("t_raw", "t_*")])
    loaded = store.read("bronze", "t_raw").orderBy("ingest_ts").collect()
    assert [r.id for r in loaded] == ["0", "1", "2"] and len({r.ingest_ts for r in loaded}) == 3


def test_types_are_inferred_from_subfolders_too(spark):
    landing, _, _ = setup(spark)
    os.makedirs(os.path.join(landing, "mes"))
    write(landing, "f_1.csv", "n\n1\n")
    write(os.path.join(landing, "mes"), "f_1.csv", "n\n1.5\n")
    schema, _ = infer_feed_schema(spark, landing, LandingFeed("f_raw", "f_*"), SchemaStore(spark, os.path.join(os.path.dirname(landing), "state")))
    assert schema["n"].dataType == T.DoubleType()


def test_withdrawn_files_leave_bronze_and_are_never_loaded(spark):
    landing, store, job = setup(spark)
    feed = LandingFeed("t_raw", "t_*")
    for k in range(3):
        write(landing, f"t_{k}.csv", f"id\n{k}\n")
    job.run([feed])
    loaded = {r.id: r.source_file for r in store.read("bronze", "t_raw").collect()}
    job.withdraw(feed, [loaded["1"], loaded["0"].replace("t_0", "t_9")])
    assert rows(store, "t_raw", "id") == [("0",), ("2",)]
    write(landing, "t_9.csv", "id\n9\n")  # withdrawn before it was loaded
    write(landing, "t_5.csv", "id\n5\n")
    LandingIngestion(spark, store, landing, job.state_root).run([feed])
    assert rows(store, "t_raw", "id") == [("0",), ("2",), ("5",)]
    job.withdraw(feed, [loaded["0"], loaded["2"]])
    assert rows(store, "t_raw", "id") == [("5",)]


def test_ingestion_lists_files_in_few_tasks(spark, tmp_path):
    name, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []

    class Watched(LandingIngestion):
        def load_batch(self, feed, modified, batch_id):
            seen.append(int(self.spark.conf.get(name)))
            super().load_batch(feed, modified, batch_id)

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("x\n1\n")
    before = spark.conf.get(name)
    store = TableStore(spark, str(tmp_path / "tables"))
    Watched(spark, store, str(tmp_path / "in"), str(tmp_path / "state")).run([LandingFeed("listed", "a*")])
    assert seen == [4 * spark.sparkContext.defaultParallelism] and spark.conf.get(name) == before
    assert [r.x for r in store.read("bronze", "listed").collect()] == ["1"]

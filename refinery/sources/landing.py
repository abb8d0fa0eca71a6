"""Incremental ingestion of landing CSV files into bronze tables, one file stream per feed.

Each feed is a set of CSV files with a header, told apart by a file-name glob in one shared
landing folder. A Structured Streaming file source (``binaryFile``, reading paths only, never
contents) discovers new files and checkpoints which ones were processed, so a rerun adds only
unseen files and a file delivered late with an old modification time is still picked up.
Each micro-batch then reads its files as CSV:

* columns bind **by header name**, never by position: each file's first line is read (a few KB,
  in Spark tasks), files are grouped by header and each group is read with its own all-text
  schema, so reordered files load correctly;
* business columns keep the delivered **text** (no inference: keys keep leading zeros, blanks
  stay), NULL for an empty cell; a feed may instead declare types, in which case cells that do
  not fit become NULL and keep their text in ``_rescued_data``;
* the saved feed schema **widens** when a file brings a new column (older rows read NULL);
* a strict feed refuses files with other columns than it knows: they are listed and left out, the
  other files load, and the run then fails naming the feed. A corrected delivery loads next time;
* lineage ``source_file`` (full path) and ``ingest_ts`` (load time) are added. Of files loaded
  together, the one modified earlier gets the earlier load time.

The micro-batch is appended to the bronze table as its own partition, replaced if the batch is
replayed after a failure, so every landing line reaches bronze exactly once.
"""

from __future__ import annotations

import csv
import json
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.parsing import PLAIN_DECIMAL_PATTERN, parse_plain_double, parse_utc_timestamp
from refinery.sources.tables import RUN_PARTITION, TableStore, work_root

RESCUED = "_rescued_data"
LINEAGE = ("source_file", "ingest_ts")
_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_CSV_OPTIONS = {"header": "true", "enforceSchema": "true", "escape": '"', "mode": "PERMISSIVE"}


@dataclass(frozen=True)
class LandingFeed:
    """One feed in the landing folder.

    table: bronze table name. glob: file-name pattern of its files. schema: declared types of
    business columns (``None`` keeps every column as text). strict: refuse files with columns
    the saved schema lacks, instead of widening it. header: refuse files that don't bring exactly
    these columns, in any order. multiline: allow line breaks inside quoted cells; turn it off for
    files so large that Spark should split them. whole_records: keep a record with more or fewer
    cells than its header whole in ``_rescued_data``, with NULL in every business column; otherwise
    its cells are bound from the left and only surplus ones are kept there.
    """

    table: str
    glob: str
    schema: T.StructType | None = None
    strict: bool = False
    multiline: bool = True
    header: tuple[str, ...] | None = None
    whole_records: bool = False

    def unfit(self, names: Sequence[str], saved: T.StructType | None) -> bool:
        """Whether a file with these columns is refused."""
        if self.header is not None:
            return sorted(names) != sorted(self.header)
        return self.strict and saved is not None and not set(names) <= {*saved.fieldNames(), *LINEAGE}


# -- reading landing files ------------------------------------------------------------------------
def header_names(line: str) -> tuple[str, ...]:
    """Column names of one CSV header line."""
    return tuple(next(csv.reader([line.lstrip("﻿")])))


_HEAD_BYTES = 1 << 16


def _first_line_reader(head_bytes: int = _HEAD_BYTES):
    """A ``mapInPandas`` function returning each path's first line, read with Arrow's file systems.

    Built as a closure so it ships to Python workers by value, without importing this package there.
    """
    def arrow_uri(path: str) -> str:
        return "file://" + path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path

    def first_lines(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        for pdf in batches:
            lines = []
            for path in pdf["path"]:
                try:
                    fs, inner = pafs.FileSystem.from_uri(arrow_uri(path))
                    head = []
                    with fs.open_input_stream(inner) as stream:
                        while chunk := stream.read(head_bytes):
                            head.append(chunk)
                            if b"\n" in chunk:
                                break
                    lines.append(b"".join(head).split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8"))
                except Exception:  # a store Arrow cannot open: the caller falls back to a Spark read
                    lines.append(None)
            yield pd.DataFrame({"path": pdf["path"], "header": pd.Series(lines, dtype=object)})

    return first_lines


def file_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Header names of each file.

    Each task opens its files and reads only their first line. For files on a store that Arrow
    cannot open, the first blocks are read as text with Spark instead.
    """
    paths = list(paths)
    if not paths:
        return {}
    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    slots = max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    found = {r.path: r.header for r in listed.repartition(slots)
             .mapInPandas(_first_line_reader(), "path string, header string").collect()}
    headers = {p: header_names(h) for p, h in found.items() if h is not None}
    missing = [p for p in paths if found.get(p) is None]
    if missing:
        first = (spark.read.text(missing)
                 .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                         "value", F.monotonically_increasing_id().alias("pos"))
                 .where(F.col("block") == 0)
                 .groupBy("path").agg(F.min_by("value", "pos").alias("header")))
        headers.update({r.path: header_names(r.header) for r in first.collect()})
    return headers


_RECORD = "_uneven_record"
_CELL = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
_MAX_COLUMNS = 20480  # Spark's default


def surplus_cells(record: Column, width: int) -> Column:
    """Filled cells of a CSV record beyond its first ``width``, as JSON from ``_c<position>`` to text; NULL if none."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(record, r"[\r\n]+\z", "")), F.lit(_CELL), F.lit(1))
    beyond = F.slice(cells, width + 1, F.greatest(F.size(cells) - width, F.lit(0)))
    named = F.map_from_entries(F.transform(beyond, lambda cell, k: F.struct(
        F.concat(F.lit("_c"), (k + width).cast("string")),
        F.when(cell.rlike(r'(?s)^".*"\z'), F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))).otherwise(cell))))
    filled = F.map_filter(named, lambda _, text: text != "")
    return F.when(F.size(filled) > 0, F.to_json(filled))


_MODIFIED = "_modified_micros"


def read_landing_files(spark: SparkSession, headers: dict[str, tuple[str, ...]], multiline: bool = True,
                       whole_records: bool = False) -> DataFrame:
    """Rows of CSV files bound to their own header names (see :func:`file_headers`), all text.

    ``_rescued_data`` and ``source_file`` follow, and when the file was modified. Columns come in order
    of first appearance; a column a file lacks is NULL on its rows. Cells beyond the header go to
    ``_rescued_data``, or with ``whole_records`` the text of every record with too many or too few cells.
    """
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, names in headers.items():
        groups[names].append(path)
    frames = []
    for names, group in groups.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in (*names, _RECORD)])
        rescued = surplus_cells(F.col(_RECORD), len(names))
        if RESCUED in names:
            rescued = F.coalesce(rescued, F.col(RESCUED))
        read = (spark.read.options(**_CSV_OPTIONS).option("multiLine", str(multiline).lower())
                .option("columnNameOfCorruptRecord", _RECORD).option("columnPruning", "false")
                .option("maxColumns", max(_MAX_COLUMNS, 2 * len(names)))
                .schema(schema).csv(group)
                .withColumns({"source_file": F.col("_metadata.file_path"),
                              _MODIFIED: F.unix_micros(F.col("_metadata.file_modification_time"))}))
        cells = [F.col(f"`{n}`") for n in names if n != RESCUED]
        if whole_records:
            uneven = F.regexp_replace(_RECORD, r"\r?\n\z", "")  # Spark gives the text of records whose cells don't match
            rescued = F.coalesce(uneven, F.col(RESCUED)) if RESCUED in names else uneven
            cells = [F.when(F.col(_RECORD).isNull(), F.col(f"`{n}`")).alias(n) for n in names if n != RESCUED]
        frames.append(read.select(*cells, rescued.alias(RESCUED), "source_file", _MODIFIED))
    if not frames:
        raise ValueError("no landing files to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# -- typing with rescue -----------------------------------------------------------------------------
_INTEGER = r"^[+-]?\d+\z"
_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def parse_as(text: Column, dtype: T.DataType) -> Column:
    """Parse delivered text as ``dtype`` with the feed rules; text that does not fit is NULL."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return parse_utc_timestamp(text)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return parse_plain_double(text).cast(dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(_INTEGER), text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE), text.try_cast("date"))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.lower(text).try_cast("boolean")
    raise ValueError(f"unsupported declared type {dtype.simpleString()}")


def apply_declared_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to ``schema``; non-empty cells that do not fit become NULL and their text
    goes to ``_rescued_data``, a JSON object from column name to original text (NULL if none), beside
    what that column already holds.
    Columns not in ``schema`` stay text."""
    typed, rescued = {}, []
    for field in schema.fields:
        if field.name not in df.columns or isinstance(field.dataType, T.StringType):
            continue
        text = F.col(field.name)
        value = parse_as(text, field.dataType)
        typed[field.name] = value
        rescued += [F.lit(field.name), F.when(text.isNotNull() & value.isNull(), text)]
    if not typed:
        return df if RESCUED in df.columns else df.withColumn(RESCUED, F.lit(None).cast("string"))
    cells = F.map_filter(F.create_map(*rescued), lambda k, v: v.isNotNull())
    if RESCUED in df.columns:
        before = F.from_json(RESCUED, T.MapType(T.StringType(), T.StringType()))
        cells = F.map_concat(cells, F.coalesce(before, F.create_map().cast("map<string,string>")))
    return df.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in df.columns if c != RESCUED],
                     F.when(F.size(cells) > 0, F.to_json(cells))
                     .otherwise(F.col(RESCUED) if RESCUED in df.columns else F.lit(None)).alias(RESCUED))


# -- schema state -------------------------------------------------------------------------------------
class SchemaStore:
    """One saved schema per feed under ``<state_root>/schemas/<table>``, newest version wins."""

    _ROW = T.StructType([T.StructField("seq", T.LongType()), T.StructField("schema_json", T.StringType())])

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.root = f"{state_root.rstrip('/')}/schemas"

    def load(self, table: str) -> T.StructType | None:
        try:
            rows = (self.spark.read.schema(self._ROW).json(f"{self.root}/{table}")
                    .orderBy(F.col("seq").desc()).limit(1).collect())
        except AnalysisException:
            return None
        return T.StructType.fromJson(json.loads(rows[0].schema_json)) if rows else None

    def load_or_infer(self, name: str, infer) -> tuple[T.StructType, bool]:
        """The saved schema ``name``, or ``infer()`` saved under it; also whether it was reused."""
        saved = self.load(name)
        if saved is not None:
            return saved, True
        schema = infer()
        self.save(name, schema)
        return schema, False

    def save(self, table: str, schema: T.StructType) -> None:
        (self.spark.createDataFrame([(time.time_ns(), schema.json())], self._ROW).coalesce(1)
         .write.mode("append").json(f"{self.root}/{table}"))


def widen(saved: T.StructType | None, names: Iterable[str]) -> T.StructType:
    """The saved text schema plus any new column names, in order of appearance."""
    saved = saved or T.StructType()
    known = set(saved.fieldNames())
    new = [n for n in names if n not in known and n not in LINEAGE]
    return T.StructType(saved.fields + [T.StructField(n, T.StringType()) for n in dict.fromkeys(new)])


# -- ingestion ----------------------------------------------------------------------------------------
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List files in a few tasks for each core. Spark otherwise starts one task for every path, and all of them report to the driver."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


class LandingIngestion:
    """Streams each feed's new landing files into its bronze table in ``store``.

    State (checkpoints, saved schemas and lists of refused files) lives under ``state_root``, one folder
    per feed.
    """

    _REFUSED = T.StructType([T.StructField("path", T.StringType()), T.StructField("columns", T.ArrayType(T.StringType())),
                             T.StructField("refused_at", T.TimestampType())])

    def __init__(self, spark: SparkSession, store: TableStore, landing_dir: str, state_root: str,
                 max_files_per_trigger: int = 10_000):
        self.spark = spark
        self.store = store
        self.landing_dir = landing_dir
        self.state_root = state_root.rstrip("/")
        self.schemas = SchemaStore(spark, state_root)
        self.max_files_per_trigger = max_files_per_trigger
        self._just_refused: dict[str, list[str]] = defaultdict(list)

    def new_files(self, feed: LandingFeed) -> DataFrame:
        """Streaming paths of files at any depth matching the feed's glob that earlier runs did not process."""
        return (self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
                .option("pathGlobFilter", feed.glob)
                .option("recursiveFileLookup", "true")
                .option("maxFileAge", "36500d")
                .option("maxFilesPerTrigger", self.max_files_per_trigger)
                .option("ignoreMissingFiles", "true")  # a file may be withdrawn before a failed batch is repeated
                .load(self.landing_dir).select("path", F.unix_micros("modificationTime").alias("modified")))

    def refused_files(self, feed: LandingFeed) -> DataFrame:
        """All files that a strict feed has refused so far: ``path``, its ``columns`` and ``refused_at``."""
        try:
            return self.spark.read.schema(self._REFUSED).option("recursiveFileLookup", "true").json(f"{self.state_root}/refused/{feed.table}")
        except AnalysisException:
            return self.spark.createDataFrame([], self._REFUSED)

    def _refuse(self, feed: LandingFeed, files: dict[str, tuple[str, ...]], batch_id: int) -> None:
        """List the refused files of a batch; a repeated batch replaces its own list."""
        (self.spark.createDataFrame([(path, list(names)) for path, names in files.items()], "path string, columns array<string>")
         .withColumn("refused_at", F.current_timestamp()).coalesce(1)
         .write.mode("overwrite").json(f"{self.state_root}/refused/{feed.table}/{batch_id:012d}"))
        self._just_refused[feed.table] += files

    def _withdrawn(self, feed: LandingFeed) -> set[str]:
        try:
            return {r.path for r in self.spark.read.schema("path string").json(f"{self.state_root}/withdrawn/{feed.table}").collect()}
        except AnalysisException:
            return set()

    def withdraw(self, feed: LandingFeed, files: Sequence[str]) -> None:
        """Take wrongly delivered files back: their rows leave bronze, and no later run loads them.

        ``files`` are full paths as in ``source_file``; the files themselves may stay in the landing folder. Repeating
        the silver and gold jobs afterwards makes every table read as if the files had never come. Only the
        micro-batches that hold such rows are written anew.
        """
        files = list(files)
        (self.spark.createDataFrame([(path,) for path in files], "path string").coalesce(1)
         .write.mode("append").json(f"{self.state_root}/withdrawn/{feed.table}"))
        layer = self.store.layers.bronze
        if not self.store.exists(layer, feed.table):
            return
        rows, gone = self.store.read(layer, feed.table), F.col("source_file").isin(files)
        work_root(self.spark)
        for part in [r[0] for r in rows.where(gone).select(RUN_PARTITION).distinct().collect()]:
            # A table can't be overwritten while it is read, so the rows that stay are kept aside first.
            kept = rows.where((F.col(RUN_PARTITION) == part) & ~gone).drop(RUN_PARTITION).checkpoint()
            self.store.append_run(kept, layer, feed.table, part)

    def load_batch(self, feed: LandingFeed, modified: dict[str, int], batch_id: int) -> None:
        """Read one micro-batch of files and store it as that batch's bronze partition.

        ``modified`` has the files' modification times in microseconds.
        """
        loaded_at = time.time_ns() // 1000
        saved = self.schemas.load(feed.table)
        withdrawn = {path.removeprefix("file:").lstrip("/") for path in self._withdrawn(feed)}
        headers = file_headers(self.spark, [path for path in modified if path.removeprefix("file:").lstrip("/") not in withdrawn])
        refused = {path: names for path, names in headers.items() if feed.unfit(names, saved)}
        if refused:
            self._refuse(feed, refused, batch_id)
            headers = {path: names for path, names in headers.items() if path not in refused}
        if not headers:
            return
        rows = read_landing_files(self.spark, headers, feed.multiline, feed.whole_records)
        names = [c for c in rows.columns if c not in (*LINEAGE, RESCUED, _MODIFIED)]
        schema = widen(saved, names)
        if saved is None or len(schema.fields) != len(saved.fields):
            self.schemas.save(feed.table, schema)
        # One row per file of the batch at most, so the join below is a small one.
        order = [(micros, k) for k, micros in enumerate(sorted(set(modified.values())))]
        rows = rows.join(F.broadcast(self.spark.createDataFrame(order, f"{_MODIFIED} long, _load_order long")), _MODIFIED, "left")
        load_time = F.timestamp_micros(F.lit(loaded_at) + F.coalesce("_load_order", F.lit(len(order)))).alias("ingest_ts")
        aligned = rows.select(*[F.col(n) if n in names else F.lit(None).cast("string").alias(n)
                                for n in schema.fieldNames() if n != RESCUED], RESCUED, "source_file", load_time)
        if feed.schema is not None:
            aligned = apply_declared_types(aligned, feed.schema)
        self.store.append_run(aligned.select(*[c for c in aligned.columns if c != "ingest_ts"], "ingest_ts"),
                              self.store.layers.bronze, feed.table, f"{batch_id:012d}")

    def start(self, feed: LandingFeed) -> StreamingQuery:
        """Start draining the feed's available files; returns without waiting."""
        def each_batch(batch: DataFrame, batch_id: int) -> None:
            modified = {r.path: r.modified for r in batch.collect()}
            if modified:
                self.load_batch(feed, modified, batch_id)

        return (self.new_files(feed).writeStream
                .queryName(f"ingest_{feed.table}")
                .option("checkpointLocation", f"{self.state_root}/checkpoints/{feed.table}")
                .trigger(availableNow=True)
                .foreachBatch(each_batch)
                .start())

    def run(self, feeds: Sequence[LandingFeed]) -> None:
        """Drain all feeds' available files, wait for every stream, and raise if any failed or refused a file."""
        self._just_refused.clear()
        failures = []
        with few_listing_tasks(self.spark):
            queries = [(feed, self.start(feed)) for feed in feeds]
            for feed, query in queries:
                try:
                    query.awaitTermination()
                except Exception as exc:  # collected so every stream is awaited before raising
                    failures.append(f"{feed.table}: {exc}")
                if refused := self._just_refused[feed.table]:
                    failures.append(f"{feed.table}: refused for their columns: {', '.join(refused)}")
        if failures:
            raise RuntimeError("ingestion failed for " + "; ".join(failures))


# -- type inference -------------------------------------------------------------------------------------
# Candidate types in order of preference; a column takes the first one all its non-empty cells fit.
_INFERENCE_ORDER = (T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType())


def infer_types(df: DataFrame, text_columns: Iterable[str] = (), skip: Iterable[str] = (*LINEAGE, RESCUED)) -> T.StructType:
    """Types of text columns from their non-empty cells, in one distributed aggregate pass.

    A column is int when every non-empty cell is an integer within 32 bits, else bigint within
    64 bits, else double for plain decimals, else date (yyyy-MM-dd), else timestamp, else string;
    a column without non-empty cells, or named in ``text_columns``, is string.
    """
    keep_text, skip = set(text_columns), set(skip)
    columns = [c for c in df.columns if c not in skip]
    checks = []
    for j, c in enumerate(columns):
        text = F.col(c)
        filled = text.isNotNull() & (text != F.lit(""))
        checks.append(F.count(F.when(filled, 1)).alias(f"filled_{j}"))
        for i, dtype in enumerate(_INFERENCE_ORDER):
            fits = parse_as(text, dtype).isNotNull()
            checks.append(F.count(F.when(filled & ~fits, 1)).alias(f"misfit_{j}_{i}"))
    row = df.agg(*checks).first().asDict()
    fields = []
    for j, c in enumerate(columns):
        dtype: T.DataType = T.StringType()
        if c not in keep_text and row[f"filled_{j}"] > 0:
            dtype = next((t for i, t in enumerate(_INFERENCE_ORDER) if row[f"misfit_{j}_{i}"] == 0), T.StringType())
        fields.append(T.StructField(c, dtype))
    return T.StructType(fields)


def landing_paths(spark: SparkSession, landing_dir: str, glob: str) -> list[str]:
    """Paths of the files at any depth matching ``glob`` in the landing folder (contents are not read)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(landing_dir).select("path"))
    return [r.path for r in files.collect()]


# Columns that always stay text, whatever their cells look like: the business keys.
KEY_COLUMNS = ("site_id", "equipment_id", "product_id", "batch_id")


def infer_feed_schema(spark: SparkSession, landing_dir: str, feed: LandingFeed, schemas: SchemaStore,
                      text_columns: Iterable[str] = KEY_COLUMNS) -> tuple[T.StructType, bool]:
    """The feed's column types, inferred from all its landing files once and saved.

    Later calls return the saved schema without reading files. Returns ``(schema, reused)``;
    the schema includes the lineage columns ``source_file`` (string) and ``ingest_ts`` (timestamp).
    """
    def infer() -> T.StructType:
        paths = landing_paths(spark, landing_dir, feed.glob)
        if not paths:
            raise ValueError(f"feed {feed.table}: no landing files and no saved schema")
        business = infer_types(read_landing_files(spark, file_headers(spark, paths), feed.multiline).drop(_MODIFIED), text_columns)
        return T.StructType(business.fields + [T.StructField("source_file", T.StringType()),
                                               T.StructField("ingest_ts", T.TimestampType())])

    return schemas.load_or_infer(f"{feed.table}.inferred", infer)

"""Reading the raw (bronze) feed tables that a run starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "dim_site_raw",
    "dim_equipment_raw",
    "dim_product_master_raw",
    "dim_product_attributes_raw",
    "batch_header_raw",
    "fact_events_src_raw",
    "fact_qc_tests_src_raw",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy access to the seven raw feed tables kept as Parquet under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def sites(self) -> DataFrame:
        return self["dim_site_raw"]

    @property
    def equipment(self) -> DataFrame:
        return self["dim_equipment_raw"]

    @property
    def product_master(self) -> DataFrame:
        return self["dim_product_master_raw"]

    @property
    def product_attributes(self) -> DataFrame:
        return self["dim_product_attributes_raw"]

    @property
    def batch_headers(self) -> DataFrame:
        return self["batch_header_raw"]

    @property
    def events(self) -> DataFrame:
        return self["fact_events_src_raw"]

    @property
    def qc_tests(self) -> DataFrame:
        return self["fact_qc_tests_src_raw"]

"""Reading the claim feeds and the diagnosis code list.

A study reads six feed tables and one code list. ``Feeds`` bundles them as
DataFrames so that every operator takes plain DataFrames and can be reused
on any source Spark can read (Parquet folders, catalog tables, streams).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcohort.sources.schemas import CODE_LIST_SCHEMA, FEED_SCHEMAS


@dataclass(frozen=True)
class Feeds:
    """The six raw claim feeds of one study.

    ``claim_record`` is the wide feed; ``claims_header`` and
    ``claims_detail`` form the header feed; ``claim_patient``,
    ``claim_diagnosis`` and ``service_line`` form the normalized feed.
    """

    claim_record: DataFrame
    claims_header: DataFrame
    claims_detail: DataFrame
    claim_patient: DataFrame
    claim_diagnosis: DataFrame
    service_line: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> Feeds:
        return replace(self, **tables)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one feed table from ``base/name.parquet`` with its declared schema."""
    schema = FEED_SCHEMAS.get(name) or (CODE_LIST_SCHEMA if name == "dx_code_list" else None)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_feeds(spark: SparkSession, base: str) -> Feeds:
    """Read all six feeds from a folder holding ``<table>.parquet`` entries."""
    return Feeds(**{name: read_table(spark, base, name) for name in FEED_SCHEMAS})


def read_code_table(spark: SparkSession, base: str) -> DataFrame:
    """The raw ``dx_code_list`` table (aml_group, code_type, code)."""
    return read_table(spark, base, "dx_code_list")


def read_code_csv(spark: SparkSession, path: str) -> DataFrame:
    """The code list as a quoted CSV file with a header row, every column text."""
    return spark.read.csv(path, header=True, schema=CODE_LIST_SCHEMA, quote='"', escape='"')


def load_code_list(raw: DataFrame) -> DataFrame:
    """Code list in the layout the matching steps use, without repeated rows.

    Values are kept exactly as stored (no trimming, case change or dot
    removal). A code listed under two groups keeps both rows. A code list is
    bounded by its coding system, so it is deduplicated in one partition
    instead of being shuffled.
    """
    return raw.coalesce(1).select(
        F.col("aml_group").cast("string").alias("aml_group"),
        F.col("code_type").cast("string").alias("code_system"),
        F.col("code").cast("string").alias("diag_code"),
    ).distinct()

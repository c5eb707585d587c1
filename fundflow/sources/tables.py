"""Batch and streaming scans of the project tables.

A table is ``<folder>/<name>.parquet``: a single Parquet file or a folder of
part files.  Scans keep only the declared columns so that Catalyst can prune
the rest at the Parquet reader and push filters into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one project table, keeping its declared columns in declared order."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*[f.name for f in schema.fields])


def _stream_schema(spark: SparkSession, path: str, name: str):
    """The schema of the files already delivered, else the declared one.

    Taking it from the files keeps, for example, a time-zone-aware load time
    readable; the declared schema serves a stream that starts before any file.
    """
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException:
        return TABLES[name]
    return T.StructType([found[f.name] if f.name in found.names else f for f in TABLES[name].fields])


#: Largest scan, in tasks, that ``spread_small_scan`` redistributes.
SPREAD_MAX_SCAN_TASKS = 32


def spread_small_scan(df: DataFrame, max_scan_tasks: int = SPREAD_MAX_SCAN_TASKS) -> DataFrame:
    """Spread a scan of a few tasks over the cluster's cores.

    A table stored as a single row group scans as one task, so CPU-heavy
    per-row work right after the scan (tokenising text) would use one core.
    A scan of at most ``max_scan_tasks`` tasks, and fewer tasks than cores,
    is round-robin repartitioned over the default parallelism first.  Each
    scan task reads at most one file split (``spark.sql.files.maxPartitionBytes``),
    so the extra shuffle moves a bounded amount of data; a larger input is
    returned unchanged and costs no shuffle, even on a cluster with more cores
    than the input has splits.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except (PySparkException, AttributeError):
        # Sessions without RDD access (Spark Connect) scan as they are.
        return df
    return df.repartition(cores) if parts < cores and parts <= max_scan_tasks else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a project table as a file stream: every new part file is new input.

    The file source only accepts folders or glob patterns, so the table path is
    given as a glob whose last character is a one-letter class; it matches the
    table itself whether that is a single file or a folder of part files.
    """
    path = table_path(data_dir, name)
    pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(_stream_schema(spark, path, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Expose the project tables to ``spark.sql`` as temporary views named like the tables."""
    registered = []
    for name in names or list(TABLES):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered

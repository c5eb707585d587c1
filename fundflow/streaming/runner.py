"""Running streaming queries to completion and reading their published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


#: Micro-batches between two snapshots of a published table.
SNAPSHOT_EVERY = 50


def snapshots_of(published: str) -> str:
    """Where the snapshots of a published change or partial table go."""
    return published + "_snapshots"


def finished_of(published: str) -> str:
    """Where finished snapshots are marked, so that none is read while it is being written."""
    return published + "_finished"


def publish_changes(path: str, keys: list[str] | None = None, schema: T.StructType | None = None, summed: bool = False):
    """foreachBatch sink: the rows of batch ``epoch`` go to ``path/epoch=<id>``.

    With ``keys`` and ``schema``, every ``SNAPSHOT_EVERY`` batches the table
    published so far is folded into ``<path>_snapshots/upto=<id>``, so reading
    the running result never has to scan more than that many batch folders
    past the newest snapshot.  Both writes overwrite, so a replayed batch
    rewrites its own output.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
        if keys and schema is not None and epoch > 0 and epoch % SNAPSHOT_EVERY == 0:
            session = batch.sparkSession
            # Built from earlier snapshots only, so a replayed batch never reads
            # the snapshot folder it is about to overwrite.
            fold = summed_partials if summed else latest_versions
            current = fold(session, path, keys, schema, upto=epoch, snapshot_before=epoch)
            current.write.mode("overwrite").parquet(f"{snapshots_of(path)}/upto={epoch}")
            session.range(1).write.mode("overwrite").parquet(f"{finished_of(path)}/upto={epoch}")

    return write


def run_available(stream_writer, checkpoint: str, every: str | None = None, name: str | None = None) -> None:
    """Run a streaming query from its checkpoint.

    By default everything available now is processed, in as many batches as
    the source options allow, and the call returns when it is done.  With
    ``every`` (a processing-time interval such as ``"1 minute"``) the query is
    started and keeps running in the background, under ``name`` in
    ``spark.streams.active``; its published table can be read between batches.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if every:
        if name:
            writer = writer.queryName(name)
        writer.trigger(processingTime=every).start()
        return
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def run_update_stream(
    aggregated: DataFrame,
    changes: str,
    checkpoint: str,
    keys: list[str],
    schema: T.StructType,
    every: str | None = None,
    name: str | None = None,
) -> None:
    """Run a streaming aggregate in update mode, publishing touched keys per batch."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(publish_changes(changes, keys, schema))
    run_available(writer, checkpoint, every, name)


def _published(spark: SparkSession, path: str, upto: int | None, before: int | None) -> tuple[DataFrame | None, int]:
    """The newest finished snapshot not past ``upto`` and older than ``before`` (or None, -1), and its batch id."""
    try:
        finished = spark.read.parquet(finished_of(path))
    except AnalysisException:
        return None, -1
    if upto is not None:
        finished = finished.filter(F.col("upto") <= upto)
    if before is not None:
        finished = finished.filter(F.col("upto") < before)
    newest = finished.agg(F.max("upto")).first()[0]
    if newest is None:
        return None, -1
    return spark.read.parquet(f"{snapshots_of(path)}/upto={newest}"), newest


def _versions(
    spark: SparkSession, path: str, schema: T.StructType, upto: int | None, before: int | None = None
) -> DataFrame | None:
    """Snapshot rows (as batch ``newest``) plus the batch folders after it, up to ``upto``."""
    snapshot, newest = _published(spark, path, upto, before)
    try:
        batches = spark.read.parquet(path).filter(F.col("epoch") > newest)
        if upto is not None:
            batches = batches.filter(F.col("epoch") <= upto)
    except AnalysisException:
        batches = None
    names = [f.name for f in schema.fields]
    parts = []
    if snapshot is not None:
        parts.append(snapshot.select(*names, F.lit(newest).alias("epoch")))
    if batches is not None:
        parts.append(batches.select(*names, F.col("epoch").cast("int").alias("epoch")))
    if not parts:
        return None
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def latest_versions(
    spark: SparkSession,
    changes: str,
    keys: list[str],
    schema: T.StructType,
    upto: int | None = None,
    snapshot_before: int | None = None,
) -> DataFrame:
    """The newest published row of every key: the running result.

    Only batches that wrote rows exist as folders; before the first batch the
    result is empty with the declared ``schema``.
    """
    published = _versions(spark, changes, schema, upto, snapshot_before)
    if published is None:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = published.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return newest.select(*keys, *[F.col("_v." + v).alias(v) for v in values]).select(*[f.name for f in schema.fields])


def summed_partials(
    spark: SparkSession,
    partials: str,
    keys: list[str],
    schema: T.StructType,
    upto: int | None = None,
    snapshot_before: int | None = None,
) -> DataFrame:
    """The running result of a job that publishes per-batch partial sums: their sum per key."""
    published = _versions(spark, partials, schema, upto, snapshot_before)
    if published is None:
        return spark.createDataFrame([], schema)
    values = [f for f in schema.fields if f.name not in keys]
    summed = published.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])
    return summed.select(*[f.name for f in schema.fields])

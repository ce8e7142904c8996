"""Helpers for reading source tables as streams and running queries with the available-now trigger."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cleansheet.runtime import scratch_scope, create_small_df
from cleansheet.sinks.keyed import KeyedTable
from cleansheet.sinks.target import Target
from cleansheet.specs import TableSpec

MAX_BATCH_BYTES_SETTING = "spark.cleansheet.maxBytesPerBatch"
"""The Spark config key that limits micro-batch input size, so a backlog is processed in checkpointed steps."""

_BATCH_BYTES_PER_CORE = 1 << 30


def file_stream(spark: SparkSession, schema: str | StructType) -> DataStreamReader:
    """Create a file stream reader with an explicit schema and a bounded micro-batch size."""
    default_max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, str(default_max_bytes))
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)


def stream_table(
    spark: SparkSession, source: str, name: str, schema: str | StructType
) -> DataFrame:
    """Read ``<source>/<name>.parquet`` as a stream."""
    # Spark can only stream a single file through a glob pattern. The same pattern also matches a folder.
    return file_stream(spark, schema).parquet(f"{source}/{{{name}.parquet}}")


def stream_table_from_spec(
    spark: SparkSession, source: str, spec: TableSpec
) -> DataFrame:
    """Read the table defined by ``spec`` as a stream. Columns missing from a file get their default values."""
    schema = StructType.fromDDL(spec.raw_schema)
    for field in spec.fields:
        if field.default != "NULL":
            # Only the file reader can distinguish a missing column from one that contains nulls.
            schema[field.name].metadata = {"EXISTS_DEFAULT": field.default}
    return stream_table(spark, source, spec.source, schema)


def run_available_now(
    df: DataFrame,
    target: Target,
    job_name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Pass all available data to ``handler`` in micro-batches, then stop.

    Args:
        df: The streaming DataFrame. Aggregations emit only their updated rows.
        target: The target that stores the checkpoint.
        job_name: The name of the checkpoint folder.
        handler: Writes a micro-batch. It must be idempotent, as the last batch may be replayed. Any scratch
            space it uses is freed after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target.path}/_progress/{job_name}")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )


def upsert_aggregation(
    aggregated_df: DataFrame,
    target: Target,
    name: str,
    keys: Sequence[str],
    remove_if: str = "false",
) -> DataFrame:
    """Upsert a streaming aggregation into the table ``name`` by ``keys``, and return the table's rows.

    Keys whose row matches ``remove_if`` are deleted from the table but remain in the aggregation state.
    """
    table = KeyedTable(target, name, keys)

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # An aggregation commits its state only when its output is consumed.
            changes_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(changes_df, batch_id, remove_if)

    run_available_now(aggregated_df, target, name, upsert_batch)
    if not table.exists():
        return create_small_df(target.spark, [], aggregated_df.schema)
    table.create_view()
    return table.read()

"""Running totals of a stream in a table that can be read while the stream runs.

Spark's stateful aggregate keeps the totals in its checkpoint, and each micro-batch appends those that
changed. Totals only grow, so the largest value of a key is its current one. That also makes repeats
harmless: a micro-batch that Spark runs again after a failure appends the same totals once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tremorlake.sources import fs

# The micro-batch interval the live layer runs at.
DEFAULT_TRIGGER = "10 seconds"


def _rows(table: str) -> str:
    return f"{table.rstrip('/')}/totals"


def start_totals(totals: DataFrame, table: str, trigger: str | None = None) -> StreamingQuery:
    """Keeps ``table`` at the totals of a streaming aggregate.

    Without a ``trigger`` the query processes what its sources hold now, in as many micro-batches as they
    allow, and stops. The checkpoint lies beside the totals; a later start goes on from there.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        # Rebalanced, the few totals of a usual micro-batch make one file, which appears as a whole.
        batch.hint("rebalance").write.mode("append").parquet(_rows(table))

    stream = totals.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", f"{table.rstrip('/')}/_checkpoint")
    return (stream.trigger(processingTime=trigger) if trigger else stream.trigger(availableNow=True)).start()


def read_totals(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current totals per key; none before the first micro-batch."""
    if not fs.exists(spark, _rows(table)):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(_rows(table))
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in schema.names if c not in keys]).select(*schema.names)


def finished(query: StreamingQuery) -> None:
    """Waits for a query that stops by itself and raises what ended it early."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def delivered(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Runs a stream to the end of its sources into Parquet files and returns all rows delivered so far.

    Spark's file sink delivers each row once, also when a run is stopped and started again on the same folder.
    """
    query = (rows.writeStream.format("parquet").option("path", f"{folder}/rows").option("checkpointLocation", f"{folder}/_checkpoint")
             .partitionBy(*partition_by).trigger(availableNow=True).start())
    finished(query)
    return read_delivered(rows.sparkSession, folder, rows.schema)


def read_delivered(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """What `delivered` has put in ``folder``; nothing before its first micro-batch."""
    if not fs.exists(spark, f"{folder}/rows/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/rows").select(*schema.names)

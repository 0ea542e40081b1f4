"""Helpers for starting streaming queries that write micro-batches to the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.items import estimate_parse_tasks
from pricelake.plans.runs import Run
from pricelake.storage.lake import Lake


def scale_shuffle_partitions(responses: DataFrame) -> int:
    """Raise the shuffle partition count for a large batch and return its number of parse tasks.

    Only the streaming query's own session is affected.
    """
    spark = responses.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    num_tasks = estimate_parse_tasks(responses)
    spark.conf.set(conf_key, max(num_tasks, int(spark.conf.get(conf_key))))
    return num_tasks


def start_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[Lake, Run, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of updates to `write_batch` as a separate run.

    With a `trigger_interval` such as "5 minutes", the query polls for input; otherwise it processes
    the available data and stops. Its checkpoint is stored in the lake alongside the tables it
    writes. A micro-batch replayed after a restart keeps its run ID, so the logs detect the replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(
            Lake(spark, lake.root),
            Run(f"{query_id}-{batch_id}", workflow=name),
            batch_df,
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{lake.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )

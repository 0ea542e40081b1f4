"""Streaming queries that incrementally update the lake's layers.

No watermarks are used, so corrections apply however late they arrive. Rows carry their delivery
sequence, so results are unaffected by arrival order, micro-batch boundaries or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.regions import state_statistics
from pricelake.plans import stages
from pricelake.plans.runs import Run, run_pending_stages
from pricelake.schemas import RUNNING_STATE_ANALYTICS
from pricelake.storage.lake import Lake
from pricelake.storage.scratch import cached_on_disk
from pricelake.streaming.sink import start_stream, scale_shuffle_partitions


def ingest_bronze(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of responses into the bronze layer."""

    def write_batch(lake: Lake, run: Run, batch_df: DataFrame) -> None:
        scale_shuffle_partitions(batch_df)
        run_pending_stages(
            lake, run, {"bronze": lambda: stages.load_bronze(lake, run, batch_df)}, None
        )

    return start_stream(responses, lake, "bronze_ingest", write_batch, every)


def refresh_layers(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of responses into every layer, with audit rows and metrics per micro-batch."""

    def write_batch(lake: Lake, run: Run, batch_df: DataFrame) -> None:
        parsed = stages.parse_responses(
            batch_df, tasks=scale_shuffle_partitions(batch_df)
        )
        stage_loaders = {
            "bronze": lambda: stages.load_bronze(lake, run, parsed),
            "silver": lambda: stages.load_silver_from_responses(lake, run, parsed),
            "gold": lambda: stages.load_gold(lake, run),
        }
        # Bronze and silver reuse the parsed items. Cache them on disk, as a batch may be large.
        with cached_on_disk(parsed.items):
            run_pending_stages(lake, run, stage_loaders, max_attempts=None)
        stages.publish_metrics(lake, run)

    return start_stream(responses, lake, "layer_refresh", write_batch, every)


def track_state_statistics(
    prices: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Update per-state statistics from a stream of flat price rows, which must have no duplicates.

    The state store holds a few exact sums per state, day and fuel, regardless of the city count.
    """

    def write_batch(lake: Lake, _: Run, updates_df: DataFrame) -> None:
        lake.table(RUNNING_STATE_ANALYTICS).upsert(updates_df)

    state_stats_df = state_statistics(prices, unique_keys=True)
    return start_stream(state_stats_df, lake, "state_statistics", write_batch, every)

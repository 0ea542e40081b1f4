"""Parse price service responses into items: one raw document per city and day.

A response body looks like this, and each element of `history` is an item:

    {"cityId": ..., "cityName": ..., "stateId": ..., "stateName": ...,
     "history": [{"applicableOn": "2024-01-31", "fuel": {"petrol": {...}, ...}}, ...]}
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.json_values import (
    restore_numbers,
    shield_numerals,
    to_iso_date,
    with_json_object,
)
from pricelake.operators.merge import exceeds_max_length
from pricelake.operators.spreading import TASK_COLUMN, spread, estimate_task_count
from pricelake.schemas import DOCUMENT_KEY, PLACE, PLACE_DETAILS, PLACE_MAX_LENGTHS

# Maps each location column to its JSON field in the response body.
_LOCATION_JSON_KEYS = {
    "city_id": "cityId",
    "city_name": "cityName",
    "state_id": "stateId",
    "state_name": "stateName",
}
_LOCATION_FIELDS_DDL = ", ".join(
    f"{field}: string" for field in _LOCATION_JSON_KEYS.values()
)
_HISTORY_BODY_SCHEMA = f"struct<{_LOCATION_FIELDS_DDL}, history: array<variant>>"

WHOLE_RESPONSE_INDEX = -1
RESPONSES_PER_TASK = 4_000
DOCUMENTS_PER_TASK = 100_000
# An endpoint whose responses exceed this fraction of a task's capacity is salted across all tasks.
_SKEW_THRESHOLD = 0.05


def with_outcome(responses: DataFrame, payload_schema: str | None = None) -> DataFrame:
    """Add each response's `outcome`: ok, http_error or bad_body.

    For ok responses, `payload` holds the fields in `payload_schema`, with numeric literals escaped
    by `shield_numerals`.
    """
    is_http_ok = F.col("http_status") < 400
    bodies = responses.withColumn("payload", F.when(is_http_ok, F.col("body")))
    if payload_schema:
        bodies = bodies.withColumn("payload", shield_numerals(F.col("payload")))
    parsed_df = with_json_object(
        bodies, "payload", F.col("payload"), payload_schema or "struct<>"
    )
    return parsed_df.withColumn(
        "outcome",
        F.when(F.isnotnull("payload"), "ok")
        .when(is_http_ok, "bad_body")
        .otherwise("http_error"),
    )


def estimate_parse_tasks(responses: DataFrame) -> int:
    """Estimate the number of tasks needed to parse `responses`."""
    return estimate_task_count(
        responses.sparkSession, responses.count(), RESPONSES_PER_TASK
    )


def repartition_responses(responses: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition responses into bounded partitions and add the partition ID as `TASK_COLUMN`.

    Duplicate responses are co-located, as are an endpoint's overlapping histories unless the
    endpoint is salted because of skew.
    """
    tasks = tasks or estimate_parse_tasks(responses)
    endpoint_counts = responses.groupBy("endpoint").agg(F.count("*").alias("_asked"))
    skewed_endpoints = endpoint_counts.filter(
        F.col("_asked") > _SKEW_THRESHOLD * RESPONSES_PER_TASK
    )
    partition_hash = F.xxhash64(
        "endpoint", F.when(F.isnotnull("_asked"), F.col("response_id"))
    )
    return (
        responses.join(F.broadcast(skewed_endpoints), "endpoint", "left")
        .select(
            *responses.columns,
            F.pmod(partition_hash, F.lit(tasks)).cast("int").alias(TASK_COLUMN),
        )
        .repartitionById(tasks, TASK_COLUMN)
    )


def item_to_json() -> Column:
    """Serialize the parsed `item` to JSON, preserving its original numeric literals."""
    return restore_numbers(F.to_json("item"))


def parse_items(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse them into one row per item and one per failed response.

    `item` is the parsed document with numeric literals escaped, and `raw_data` is its JSON text
    with the original literals restored. `delivery` is the sort key for delivery order.
    `reason` is null for valid items. Otherwise it holds the rejection reason, and `raw_text` holds
    the item or the failed response's body (with `item_index` -1). `TASK_COLUMN` is kept if present.
    """
    task_cols = [TASK_COLUMN] if TASK_COLUMN in responses.columns else []
    parsed_df = with_outcome(
        responses.dropDuplicates(["response_id", *task_cols]), _HISTORY_BODY_SCHEMA
    )
    is_failed = F.isnull("payload")
    histories = parsed_df.select(
        *task_cols,
        "response_id",
        "endpoint",
        "fetched_at",
        F.when(is_failed, F.col("outcome")).alias("failure"),
        F.when(is_failed, F.col("body")).alias("failed_body"),
        *[
            restore_numbers(F.col("payload")[field]).alias(name)
            for name, field in _LOCATION_JSON_KEYS.items()
        ],
        F.col("payload.history").alias("history"),
    )
    items = (
        histories.select("*", F.posexplode_outer("history").alias("position", "item"))
        .filter(F.isnotnull("position") | F.isnotnull("failure"))
        .withColumns(
            {
                "item_index": F.coalesce("position", F.lit(WHOLE_RESPONSE_INDEX)),
                "applicable_on": to_iso_date(
                    F.try_variant_get("item", "$.applicableOn", "string")
                ),
            }
        )
    )
    reason = (
        F.when(F.isnotnull("failure"), F.col("failure"))
        .when(F.isnull("city_id") | F.isnull("state_id"), "missing_id")
        .when(exceeds_max_length(PLACE_MAX_LENGTHS), "too_long")
        .when(F.isnull("applicable_on"), "bad_date")
    )
    raw_data = item_to_json()
    raw_text = F.when(F.isnotnull("reason"), F.coalesce(raw_data, "failed_body"))
    return items.withColumn("reason", reason).select(
        *task_cols,
        "response_id",
        "item_index",
        "endpoint",
        *PLACE,
        "applicable_on",
        "item",
        raw_data.alias("raw_data"),
        F.struct("fetched_at", "response_id", "item_index").alias("delivery"),
        "reason",
        raw_text.alias("raw_text"),
    )


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed items or quotes that passed validation."""
    return parsed_df.filter(F.isnull("reason")).drop("reason", "raw_text")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed items or quotes that failed validation."""
    return parsed_df.filter(F.isnotnull("reason"))


def deduplicate_deliveries(
    versions: DataFrame,
    key: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key, with `first_cols` from its first delivery and `last_cols` from its last.

    This uses an aggregate rather than a ranking window, so partial aggregation reduces a frequently
    polled city to one row per task before the shuffle.
    """
    delivery = F.col("delivery")
    return (
        versions.groupBy(*key)
        .agg(
            F.min_by(
                F.struct(delivery.alias("first_delivery"), *first_cols), delivery
            ).alias("first"),
            F.max_by(
                F.struct(delivery.alias("last_delivery"), *last_cols), delivery
            ).alias("last"),
        )
        .select(*key, "first.*", "last.*")
    )


def deduplicate_with_rejects(
    parsed_df: DataFrame,
    key: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    tasks: int,
) -> DataFrame:
    """Like `deduplicate_deliveries`, for parsed rows that have `TASK_COLUMN` and may include rejects.

    `versions` counts the input rows merged into each row. Rejects remain separate rows, preserved in
    the `reject` struct. Each task pre-aggregates its own rows, so most versions are never shuffled.
    """
    non_variant_cols = [name for name, dtype in parsed_df.dtypes if dtype != "variant"]
    rows = parsed_df.select(
        *key,
        TASK_COLUMN,
        F.when(F.isnotnull("reason"), F.struct(*non_variant_cols)).alias("reject"),
        F.struct(F.col("delivery").alias("first_delivery"), *first_cols).alias("first"),
        F.struct(F.col("delivery").alias("last_delivery"), *last_cols).alias("last"),
    )
    first_last_aggs = (
        F.min_by("first", "first.first_delivery").alias("first"),
        F.max_by("last", "last.last_delivery").alias("last"),
    )
    return (
        rows.groupBy(*key, "reject", TASK_COLUMN)
        .agg(*first_last_aggs, F.count("*").alias("versions"))
        .repartition(tasks, "city_id", "reject")
        .groupBy(*key, "reject")
        .agg(*first_last_aggs, F.sum("versions").alias("versions"))
        .select(*key, "first.*", "last.*", "versions", "reject.reason", "reject")
    )


def get_latest_documents(items: DataFrame, tasks: int | None = None) -> DataFrame:
    """Build bronze rows from valid items: the latest document with the earliest location details.

    If `tasks` is given, items must already be partitioned by task and may include rejects. Serializing
    JSON costs as much as parsing it, so documents are serialized only after deduplication.
    """
    dedup_args = items.drop("raw_data"), DOCUMENT_KEY, PLACE_DETAILS, ["item"]
    latest_df = (
        deduplicate_with_rejects(*dedup_args, tasks)
        if tasks
        else deduplicate_deliveries(*dedup_args)
    )
    return latest_df.withColumn("raw_data", item_to_json()).drop("item")


def repartition_documents(bronze: DataFrame, size: int | None = None) -> DataFrame:
    """Repartition bronze rows by city and day into bounded partitions, co-locating duplicates.

    Spark packs files into tasks by compressed size, largest first, so one scan task may read
    millions of documents while the others share a few small daily partitions.
    """
    return spread(bronze, *DOCUMENT_KEY, rows_per_task=DOCUMENTS_PER_TASK, size=size)


def deduplicate_documents(bronze: DataFrame) -> DataFrame:
    """Keep the latest bronze row per city and day, since imported files may contain duplicates."""
    value_cols = bronze.drop(*DOCUMENT_KEY, "ingestion_timestamp").columns
    latest_record = F.max(F.struct("ingestion_timestamp", *value_cols)).alias("newest")
    return (
        bronze.groupBy(*DOCUMENT_KEY)
        .agg(latest_record)
        .select(*DOCUMENT_KEY, "newest.*")
    )

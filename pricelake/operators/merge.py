"""Schema enforcement, constraint checks and upserts for keyed tables."""

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.functions.clock import timestamp_ntz_literal
from pricelake.operators.selection import is_in_dates
from pricelake.operators.spreading import TASK_COLUMN, spread, repartition_by_day
from pricelake.schemas import TableSpec

# Maximum number of bitmasks per key set; each takes two numbers, so all can be broadcast.
MASK_SLOTS = 2**21
# Orders the stored versions of a key: later patches sort higher, and non-patch rows have null.
WRITE_ID = "write_id"


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Return a predicate that is true where any listed column exceeds its maximum length."""
    return reduce(or_, (F.length(name) > limit for name, limit in max_lengths.items()))


def fit_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select and cast the schema's columns. Only missing columns are filled with a default or null."""
    column_exprs = {**(defaults or {}), **{name: F.col(name) for name in rows.columns}}
    null_value = F.lit(None)
    return rows.select(
        [
            column_exprs.get(f.name, null_value).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _raise_on_violation(
    rows: DataFrame, violation: Column, spec: TableSpec
) -> DataFrame:
    """Add a lazy assertion that fails the job and reports the key if `violation` is not null."""
    message = F.concat_ws(
        ": ", F.lit(spec.name), violation, F.struct(*spec.key).cast("string")
    )
    return rows.filter(F.assert_true(violation.isNull(), message).isNull())


def conform_to_spec(
    rows: DataFrame, spec: TableSpec, written_at: datetime
) -> DataFrame:
    """Enforce `spec` and add audit timestamps; null, type or length violations fail the write."""
    for name, source_type in rows.dtypes:
        target_type = (
            spec.schema[name].dataType.simpleString()
            if name in spec.schema.names
            else source_type
        )
        if source_type != target_type:
            cast_failed = F.isnotnull(name) & F.col(name).try_cast(target_type).isNull()
            rows = _raise_on_violation(
                rows, F.when(cast_failed, f"{name} does not fit {target_type}"), spec
            )
    timestamped_df = rows.withColumns(
        dict.fromkeys(spec.stamps, timestamp_ntz_literal(written_at))
    )
    defaults = {name: F.lit(value) for name, value in spec.defaults.items()}
    violations = [
        F.when(F.isnull(name), f"{name} is required")
        for name in spec.key + spec.required
    ]
    violations += [
        F.when(F.length(name) > limit, f"{name} is longer than {limit}")
        for name, limit in spec.max_lengths.items()
    ]
    return _raise_on_violation(
        fit_schema(timestamped_df, spec.schema, defaults), F.coalesce(*violations), spec
    )


def has_duplicate_keys(rows: DataFrame, spec: TableSpec) -> bool:
    """Return whether any two rows share a key. The key must include a date column.

    Only the date and a hash of the other key columns are shuffled, into bounded partitions. Dates
    are encoded in 64-day bitmasks, so more rows than set bits indicates a duplicate. A hash collision
    can cause a false positive, which only sends callers down the slower path that handles duplicates.
    """
    day_col, *series_cols = spec.storage_order
    keys = spread(
        rows.select(day_col, F.xxhash64(*series_cols).alias("series")), "series"
    )
    masks = keys.groupBy("series", F.shiftright(F.unix_date(day_col), 6)).agg(
        F.count("*").alias("rows"),
        F.expr(f"bit_or(shiftleft(1L, unix_date({day_col}) & 63))").alias("days"),
    )
    return masks.agg(F.count_if(F.col("rows") > F.bit_count("days"))).first()[0] > 0


def sift(
    rows: DataFrame, keys: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches, without shuffling `rows`.

    Like a Bloom filter: each city's dates are encoded in 64-day bitmasks, hashed into a bounded number
    of slots. Collisions only add false positives to the first DataFrame, which needs an exact check.
    """
    day_col, city_col = spec.storage_order[:2]
    slot = F.pmod(
        F.xxhash64(city_col, F.shiftright(F.unix_date(day_col), 6)), F.lit(MASK_SLOTS)
    )
    day_bit = F.expr(f"shiftleft(1L, unix_date({day_col}) & 63)")
    masks = keys.groupBy(slot.alias("_slot")).agg(F.bit_or(day_bit).alias("_days"))
    joined_df = rows.join(F.broadcast(masks), slot == F.col("_slot"), "left")
    may_match = F.coalesce("_days", F.lit(0)).bitwiseAND(day_bit) != 0
    return joined_df.filter(may_match).select(rows.columns), joined_df.filter(
        ~may_match
    ).select(rows.columns)


def get_latest_rows(stored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the rows with each key's highest `WRITE_ID`, sorted within partitions by key (date last)."""
    key_window = Window.partitionBy(
        *sorted(spec.key, key=lambda name: name == spec.day_column)
    )
    ranked_df = stored_df.withColumn(
        "_rank", F.rank().over(key_window.orderBy(F.desc(WRITE_ID)))
    )
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank", WRITE_ID)


def _raise_on_duplicate_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return _raise_on_violation(
        rows, F.when(F.col("arrivals") > 1, "the key is repeated"), spec
    )


def insert(
    incoming_df: DataFrame,
    spec: TableSpec,
    rows_per_day: Mapping[date, int] | None = None,
) -> DataFrame:
    """Like `merge` into an empty target: only sort the rows and check for duplicate keys."""
    key = partition_cols = spec.storage_order
    if rows_per_day is not None:
        incoming_df = repartition_by_day(incoming_df, *key[:2], rows_per_day)
        partition_cols = [*key, TASK_COLUMN]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(key[0])
    )
    unique_df = _raise_on_duplicate_keys(
        incoming_df.withColumn("arrivals", row_number), spec
    )
    return unique_df.select(
        *key, *[name for name in spec.schema.names if name not in key]
    )


def merge(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    spec: TableSpec,
    rows_per_day: Mapping[date, int] | None = None,
    patch_days: Collection[date] = (),
) -> DataFrame:
    """Upsert `incoming_df` into `stored_df`: insert new keys, update matched keys, delete nothing.

    A match updates only the columns listed in the table's `on_conflict` rules, and an incoming
    null is treated like any other value. Duplicate incoming keys fail the write. If the stored rows
    have a `WRITE_ID`, the latest version of each key is used.

    Given `rows_per_day`, the expected row counts, the same shuffle also partitions the result for
    writing by day. For dates in `patch_days`, only keys present in `incoming_df` are returned.
    """
    key = spec.storage_order
    value_cols = [name for name in spec.schema.names if name not in key]
    version_cols = [WRITE_ID] if WRITE_ID in stored_df.columns else []
    combined_df = stored_df.select(
        *key, F.struct(*version_cols, *value_cols).alias("stored")
    ).unionByName(
        incoming_df.select(*key, F.struct(*value_cols).alias("incoming")),
        allowMissingColumns=True,
    )
    if rows_per_day is None:
        groups = combined_df.groupBy(*key)
    else:
        groups = repartition_by_day(combined_df, *key[:2], rows_per_day).groupBy(
            *key, TASK_COLUMN
        )
    paired_df = groups.agg(
        F.max("stored").alias("stored"),
        F.max("incoming").alias("incoming"),
        F.count("incoming").alias("arrivals"),
    )
    if patch_days:
        paired_df = paired_df.filter(
            (F.col("arrivals") > 0) | ~is_in_dates(spec.day_column, patch_days)
        )
    update_conditions = {
        name: rule.when for rule in spec.on_conflict for name in rule.columns
    }

    def build_merge_expr(name: str) -> str:
        should_update = (
            f"incoming IS NOT NULL AND ({update_conditions.get(name, 'false')})"
        )
        return f"if(stored IS NULL OR ({should_update}), incoming.{name}, stored.{name}) AS {name}"

    return _raise_on_duplicate_keys(paired_df, spec).selectExpr(
        *key, *map(build_merge_expr, value_cols)
    )


def upsert_action(timestamp_col: str, written_at: datetime) -> Column:
    """Classify a stored row as inserted, updated or kept by the write at `written_at`."""
    write_timestamp = timestamp_ntz_literal(written_at)
    return (
        F.when(F.col("created_timestamp") == write_timestamp, "inserted")
        .when(F.col(timestamp_col) == write_timestamp, "updated")
        .otherwise("kept")
    )

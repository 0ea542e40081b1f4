from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators.merge import upsert_action
from pricelake.operators.selection import filter_recent_priced
from pricelake.storage.tables import Version
from tests.builders import (
    day,
    make_document,
    make_documents_df,
    minute,
    money,
    make_price,
    make_prices_df,
    values,
)


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    assert (
        lake.silver.read().dtypes
        == lake.spark.createDataFrame([], schemas.SILVER.schema).dtypes
    )
    assert [table.read().count() for table in (lake.silver, lake.run_log)] == [0, 0]


def test_upsert_updates_only_amounts_and_preserves_unmatched_rows(spark, lake):
    existing_rows = [
        make_price("a", 0, 1, city_name=None, currency="INR"),
        make_price("b", 0, 2),
        make_price("c", 1, 3),
    ]
    incoming_rows = [
        make_price("a", 0, None, change=5, city_name="New", currency="USD"),
        make_price("d", 0, 4),
    ]
    lake.silver.upsert(make_prices_df(spark, existing_rows), minute(1))
    lake.silver.upsert(make_prices_df(spark, incoming_rows), minute(2))

    action = upsert_action("processed_timestamp", minute(2))
    columns = ["city_id", "retail_price", "price_change", "city_name", "currency"]
    assert values(lake.silver.read(), *columns, "processed_timestamp", action) == [
        ("a", None, 5, None, "INR", minute(2), "updated"),
        ("b", 2, None, None, None, minute(1), "kept"),
        ("c", 3, None, None, None, minute(1), "kept"),
        ("d", 4, None, None, None, minute(2), "inserted"),
    ]


def test_upsert_writes_only_affected_partitions_and_preserves_existing_files(
    spark, lake
):
    lake.silver.upsert(
        make_prices_df(spark, [make_price("a", offset, 1) for offset in range(3)])
    )
    snapshot_df = lake.silver.read()
    mtimes_before = get_parquet_mtimes(lake.root)
    lake.silver.upsert(make_prices_df(spark, [make_price("a", 1, 2)]))

    mtimes_after = get_parquet_mtimes(lake.root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert [path.parts[-2] for path in mtimes_after.keys() - mtimes_before] == [
        f"applicable_on={day(1)}"
    ]
    assert values(snapshot_df, "retail_price") == [(1,), (1,), (1,)]
    assert lake.silver.unused_folders() == []
    lake.silver.rewrite()
    assert len(lake.silver.unused_folders()) == 4


def test_upsert_across_all_partitions_writes_only_corrected_rows(spark, lake):
    rows = [
        make_price(str(city), offset, 1) for city in range(50) for offset in range(20)
    ]
    lake.silver.upsert(make_prices_df(spark, rows))
    mtimes_before = get_parquet_mtimes(lake.root)
    lake.silver.upsert(
        make_prices_df(
            spark, [make_price(str(offset), offset, 2) for offset in range(20)]
        )
    )

    new_files = get_parquet_mtimes(lake.root).keys() - mtimes_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 20
    assert values(lake.silver.read().groupBy("retail_price").count()) == [
        (1, 980),
        (2, 20),
    ]


def test_latest_patch_takes_precedence_and_excess_patches_trigger_compaction(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("pricelake.storage.tables.MAX_PATCHES", 2)
    lake.silver.upsert(
        make_prices_df(
            spark, [make_price("a", 0, 9, city_name="First"), make_price("b", 0, 9)]
        )
    )
    for amount, expected_patch_count in [(5, 1), (None, 2), (7, 0), (1, 1)]:
        lake.silver.upsert(make_prices_df(spark, [make_price("a", 0, amount)]))
        stored_rows = values(lake.silver.read(), "city_id", "city_name", "retail_price")
        assert stored_rows == [("a", "First", amount), ("b", None, 9)]
        assert (
            sum(map(len, lake.silver.version().patches.values()))
            == expected_patch_count
        )


def test_defaults_fill_omitted_columns_but_not_nulls(spark, lake):
    lake.bronze.upsert(
        make_documents_df(spark, [make_document("a", 0, "{}")]), minute(6)
    )
    missing_columns_df = make_documents_df(spark, [make_document("b", 0, "{}")]).drop(
        "country_id", "ingestion_timestamp"
    )
    lake.bronze.upsert(missing_columns_df, minute(7))
    assert values(
        lake.bronze.read(), "city_id", "country_id", "ingestion_timestamp"
    ) == [
        ("a", None, minute(6)),
        ("b", "india", minute(7)),
    ]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([make_price("b", 0, 1), make_price("b", 0, 2)], "the key is repeated"),
        ([make_price(None, 0, 1)], "city_id is required"),
        ([make_price("b", 0, 1, state_id=None)], "state_id is required"),
        ([make_price("b", 0, 1, applicable_on=None)], "applicable_on is required"),
        ([make_price("b", 0, 1, currency="x" * 11)], "currency is longer than 10"),
    ],
)
def test_constraint_violation_fails_write_and_leaves_table_unchanged(
    spark, lake, rows, complaint
):
    lake.silver.upsert(make_prices_df(spark, [make_price("a", 0, 1)]))
    for write in (lake.silver.upsert, lake.silver.replace):
        with pytest.raises(PySparkException, match=complaint):
            write(make_prices_df(spark, [make_price("a", 0, 9), *rows]))
    assert values(lake.silver.read(), "city_id", "retail_price") == [("a", 1)]


@pytest.mark.parametrize("text", ["N/A", "100000000"])
def test_values_are_cast_to_declared_types_or_rejected(spark, lake, text):
    df = make_prices_df(spark, [make_price("a", 0, 1)]).withColumn(
        "applicable_on", F.lit("2024-01-03")
    )
    lake.silver.upsert(df.withColumn("retail_price", F.lit("2.505")))
    with pytest.raises(PySparkException, match="retail_price does not fit"):
        lake.silver.upsert(df.withColumn("retail_price", F.lit(text)))
    assert values(lake.silver.read(), "applicable_on", "retail_price") == [
        (day(2), money(2.51))
    ]


def test_upsert_rejects_rows_outside_declared_partitions_without_data_loss(spark, lake):
    lake.silver.upsert(make_prices_df(spark, [make_price("a", 0, 1)]))
    with pytest.raises(ValueError, match="outside the days"):
        lake.silver.upsert(
            make_prices_df(spark, [make_price("b", 0, 1)]), days=[day(1)]
        )
    assert values(lake.silver.read(), "city_id") == [("a",)]


def test_commit_rejects_duplicate_version(lake):
    for version_number in range(1, 12):
        lake.silver.commit(Version(version_number))
        assert lake.silver.version().number == version_number
    with pytest.raises(FileExistsError):
        lake.silver.commit(Version(11))


def test_replace_with_empty_dataframe_empties_table(spark, lake):
    lake.silver.replace(make_prices_df(spark, [make_price("a", 0, 1)]))
    lake.silver.replace(make_prices_df(spark, []))
    assert lake.silver.read().count() == 0


def test_external_files_are_read_in_place_until_table_is_rewritten(
    spark, lake, tmp_path
):
    export_path = str(tmp_path / "export")
    make_prices_df(
        spark, [make_price("a", 0, 1), make_price("b", 0, 2), make_price("a", 1, 3)]
    ).write.parquet(export_path)
    mtimes_before = get_parquet_mtimes(export_path)
    lake.silver.create(adopt=export_path)
    lake.silver.upsert(make_prices_df(spark, [make_price("a", 0, 9)]))
    lake.create()

    expected = [("a", 3), ("a", 9), ("b", 2)]
    assert values(lake.silver.read(), "city_id", "retail_price") == expected
    lake.silver.rewrite()
    assert values(lake.silver.read(), "city_id", "retail_price") == expected
    assert all(lake.root in path for path in lake.silver.read().inputFiles())
    assert get_parquet_mtimes(export_path) == mtimes_before


def test_date_filter_prunes_partitions(spark, lake):
    lake.silver.upsert(
        make_prices_df(
            spark, [make_price("a", offset, offset) for offset in (0, 9, 10, 40)]
        )
    )
    for path in get_parquet_mtimes(lake.root):
        if path.parts[-2] < f"applicable_on={day(10)}":
            path.write_bytes(b"unreadable on purpose")
    recent_df = filter_recent_priced(lake.silver.read(), as_of=day(40))
    assert values(recent_df, "retail_price") == [(10,), (40,)]


def test_calendar_boundary_dates_round_trip(spark, lake):
    boundary_dates = [day(0).min, day(0).replace(1582, 10, 10), day(0).max]
    for amount in (1, 2):
        rows = [
            make_price("a", 0, amount, applicable_on=price_date)
            for price_date in boundary_dates
        ]
        lake.silver.upsert(make_prices_df(spark, rows))
    stored_rows = values(lake.silver.read(), "applicable_on", "retail_price")
    assert stored_rows == [(price_date, 2) for price_date in boundary_dates]


def test_log_append_is_idempotent(spark, lake):
    for entry_id, row_count in [("a/1", 1), ("a/1", 50), ("a/2", 2), ("b", 4)]:
        lake.run_log.append(spark.range(row_count), entry_id)
    assert (lake.run_log.read("a").count(), lake.run_log.read().count()) == (3, 7)

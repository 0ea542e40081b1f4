import pytest

from pricelake.cli import QUERIES, main
from pricelake.storage.lake import Lake
from tests.builders import values


def test_running_stages_individually_matches_daily_job(spark, data_root, tmp_path):
    input_args = ["--input", str(data_root / "sf0.001")]
    daily_root = str(tmp_path / "whole")
    staged_root = str(tmp_path / "staged")
    main(
        [
            "daily",
            *input_args,
            "--lake",
            daily_root,
            "--run-id",
            "today",
            "--run-date",
            "2024-02-05",
        ]
    )
    for command in (
        ["adopt", *input_args],
        ["bronze", *input_args],
        ["silver"],
        ["gold"],
        ["metrics"],
    ):
        main([*command, "--lake", staged_root])

    metrics = [
        values(
            Lake(spark, root).metrics.read().filter("fuel_type IS NOT NULL"),
            "metric",
            "value",
        )
        for root in (daily_root, staged_root)
    ]
    assert metrics[0] == metrics[1] != []


def test_loaded_lake_can_be_inspected(spark, data_root, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path / "a lake")]
    main(["first-load", "--input", str(data_root / "sf0.001"), *lake_args])
    main(["compact", *lake_args])
    main(["showcase", *lake_args, "--reports", str(tmp_path / "reports")])
    main(["sql", "SELECT concat('stages: ', count(*)) FROM run_log", *lake_args])
    stdout = capsys.readouterr().out
    assert "petrol_price" in stdout
    assert "stages: 3" in stdout


def test_query_writes_to_output_path(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "silver_preview",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 12


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "-h"])
    stdout = capsys.readouterr().out
    assert all(query.__doc__ in stdout for query in QUERIES.values())


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--input", "."])


def test_rejects_keep_option_for_query_without_artifacts():
    with pytest.raises(SystemExit):
        main(["query", "silver_preview", "--input", ".", "--keep", "models"])

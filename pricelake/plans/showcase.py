"""Inspection job that writes reports for reviewing the data loaded into each layer."""

from pyspark.sql import DataFrame

from pricelake.operators import previews
from pricelake.operators.profiling import fuel_statistics
from pricelake.storage.scratch import write_reports


def inspect_layers(
    bronze: DataFrame, silver: DataFrame, states: DataFrame, output_folder: str
) -> dict[str, DataFrame]:
    """Write previews, fuel statistics and layer counts under `output_folder`, by report name."""
    reports = {
        "bronze_preview": previews.bronze_preview(bronze),
        "silver_preview": previews.silver_preview(silver),
        "fuel_statistics": fuel_statistics(silver).orderBy("fuel_type"),
        "gold_preview": previews.gold_preview(states),
        "layer_counts": previews.layer_counts(bronze, silver, states),
    }
    return write_reports(reports, output_folder)

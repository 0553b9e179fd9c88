"""Operational jobs that report on the load log, watermarks and feed deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import audit, deliveries
from tillhouse.plans.export import export_lines
from tillhouse.sources.feeds import ONLINE, read_lines
from tillhouse.sources.parquet import read_table
from tillhouse.sources.scratch import new_scratch_path


def latest_run_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log rows for each load step."""
    return audit.get_latest_steps(read_table(spark, data_dir, "load_log"))


def load_step_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, failure count, row counts and total run time for each load step."""
    return audit.summarise_load_log(
        read_table(spark, data_dir, "load_log"), "layer_name", "procedure_name"
    )


def feed_mark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's watermark before and after each delivery, with staged, late and undated line counts."""
    return deliveries.watermark_history(read_lines(spark, data_dir))


def shared_mark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales that would be dropped from each delivery if both feeds shared one watermark."""
    return deliveries.shared_watermark_losses(read_lines(spark, data_dir))


def audit_customer_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers inserted, updated or left unchanged by each online delivery."""
    return deliveries.customer_merge_counts(read_lines(spark, data_dir, [ONLINE]))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and approximate quantiles of the line amounts in each delivery."""
    return deliveries.amount_quantiles(read_lines(spark, data_dir))


def count_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivery that are new, redelivered or duplicated within the delivery."""
    return deliveries.repeated_lines(read_lines(spark, data_dir))


def export_unified_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feeds to CSV with a unified schema and return the rows read back from the files."""
    return export_lines(read_lines(spark, data_dir), new_scratch_path(spark, "export"))

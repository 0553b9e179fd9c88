"""Metrics on the actual or simulated effect of each feed delivery on the warehouse.

The functions take unified lines with a `delivered_on` column. A feed delivers at most once a day, so
window sizes and the watermark broadcast are bounded by the number of days, regardless of line count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import INITIAL_WATERMARK, TOTAL
from tillhouse.functions.cells import as_number
from tillhouse.functions.text import format_column_list
from tillhouse.operators.joins import join_on
from tillhouse.plans.members.people import CONTACT_COLUMNS, get_latest_contacts
from tillhouse.sources.feeds import FEEDS

DELIVERY_KEY = ("feed", "delivered_on")

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_INITIAL_WATERMARK_SQL = f"TIMESTAMP_NTZ '{INITIAL_WATERMARK}'"


def _with_watermarks(lines: DataFrame) -> DataFrame:
    """Add the per-feed watermark and the watermark shared by both feeds, based on earlier delivery dates."""
    feed_names_sql = ", ".join(f"'{feed.name}'" for feed in FEEDS)
    prior_days_window = "PARTITION BY viewer ORDER BY delivered_on RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    watermarks = (
        lines.groupBy(*DELIVERY_KEY)
        .agg(F.expr("max(event_time) AS latest"))
        .selectExpr("*", f"explode(array({feed_names_sql})) AS viewer")
        .selectExpr(
            *DELIVERY_KEY,
            "viewer",
            f"greatest({_INITIAL_WATERMARK_SQL}, max(if(feed = viewer, latest, NULL)) OVER ({prior_days_window})) AS own_mark",
            f"greatest({_INITIAL_WATERMARK_SQL}, max(latest) OVER ({prior_days_window})) AS shared_mark",
        )
        .filter("feed = viewer")
    )
    return join_on(lines, F.broadcast(watermarks), DELIVERY_KEY, "left")


def watermark_history(lines: DataFrame) -> DataFrame:
    """Return each feed's watermark before and after each delivery, with staged, late and undated line counts."""
    return (
        _with_watermarks(lines)
        .groupBy(*DELIVERY_KEY, F.expr("own_mark AS mark_before"))
        .agg(
            F.expr("max(greatest(own_mark, event_time)) AS mark_after"),
            F.expr("count_if(event_time > own_mark) AS staged_lines"),
            F.expr("count_if(event_time <= own_mark) AS late_lines"),
            F.expr("count_if(event_time IS NULL) AS undated_lines"),
        )
    )


def shared_watermark_losses(lines: DataFrame) -> DataFrame:
    """Count and sum each delivery's sales that pass the per-feed watermark but a shared watermark would drop."""
    is_lost = F.expr("event_time > own_mark AND event_time <= shared_mark")
    lost_amount = F.coalesce(F.sum(F.when(is_lost, as_number("amount"))), F.lit(0))
    return (
        _with_watermarks(lines)
        .groupBy(*DELIVERY_KEY, "shared_mark")
        .agg(
            F.count_if(is_lost).alias("lost_lines"),
            lost_amount.cast(TOTAL).alias("lost_amount"),
        )
    )


def customer_merge_counts(web_lines: DataFrame) -> DataFrame:
    """Count inserted, updated and unchanged customers per delivery, as if upserted in delivery order.

    All deliveries are replayed at once by comparing each customer with their previous delivery.
    """
    contact_struct = f"struct({format_column_list(CONTACT_COLUMNS)})"
    previous_contact = (
        f"lag({contact_struct}) OVER (PARTITION BY customer_key ORDER BY delivered_on)"
    )
    return (
        get_latest_contacts(web_lines, "delivered_on")
        .selectExpr(
            "delivered_on",
            "customer_key IS NOT NULL AS keyed",
            f"{contact_struct} = {previous_contact} AS same",
        )
        .groupBy("delivered_on")
        .agg(
            F.expr("count_if(keyed AND same IS NULL) AS inserted"),
            F.expr("count_if(keyed AND NOT same) AS updated"),
            F.expr("count_if(keyed AND same) AS unchanged"),
        )
        .selectExpr("*", "sum(inserted) OVER (ORDER BY delivered_on) AS stored_after")
    )


def amount_quantiles(lines: DataFrame) -> DataFrame:
    """Summarise the distribution of valid amounts per delivery, to help detect files with shifted decimals."""
    return (
        lines.select(*DELIVERY_KEY, as_number("amount").alias("amount"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.expr("count(amount) AS value_count"),
            F.expr("min(amount) AS min_amount"),
            F.expr("max(amount) AS max_amount"),
            F.expr(
                f"approx_percentile(amount, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p01",
            "quantiles[1] AS p50",
            "quantiles[2] AS p99",
        )
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Count each delivery's new lines, lines resent from earlier deliveries, and duplicates within the delivery."""
    first_delivery = "min(delivered_on) OVER (PARTITION BY feed, line_hash)"
    return (
        lines.groupBy(*DELIVERY_KEY, "line_hash")
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            *DELIVERY_KEY, "copies", f"delivered_on = {first_delivery} AS is_new"
        )
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.expr("sum(copies) AS line_count"),
            F.expr("count_if(is_new) AS new_lines"),
            F.expr("count_if(NOT is_new) AS resent_lines"),
            F.expr("sum(copies - 1) AS repeated_lines"),
        )
    )

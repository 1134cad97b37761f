"""Sales reports from the curated business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.functions.money import exact_sum, ratio


def campaign_spend_return(campaigns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per curated campaign: sales tagged with it, their revenue, and revenue
    per unit of monthly cost (NULL when the cost is 0)."""
    sales = transactions.where(F.col("utm_campaign").isNotNull()).groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("_tx"), exact_sum(F.col("amount")).alias("_rev")
    )
    joined = campaigns.select("utm_campaign", "channel", "monthly_cost").join(sales, "utm_campaign", "left")
    revenue = F.coalesce(F.round("_rev", 2), F.lit(0).cast("decimal(30,2)"))
    return joined.select(
        "utm_campaign",
        "channel",
        "monthly_cost",
        F.coalesce("_tx", F.lit(0)).cast("bigint").alias("transactions"),
        revenue.cast("double").alias("revenue"),
        ratio(revenue, F.col("monthly_cost").try_cast("decimal(24,6)"), 4).alias("revenue_to_cost"),
    )


def daily_sales_by_payment(transactions: DataFrame) -> DataFrame:
    """Per day and payment method: sales, tickets and revenue."""
    return transactions.groupBy("dt", "payment_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("tickets"),
        F.round(exact_sum(F.col("amount")), 2).cast("double").alias("revenue"),
    )


def show_sell_through(catalog: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per curated show: tickets sold against capacity (may exceed 1)."""
    sold = transactions.groupBy("event_id").agg(F.sum("quantity").alias("_sold"))
    joined = catalog.select("event_id", "name", "capacity").join(sold, "event_id", "left")
    tickets = F.coalesce("_sold", F.lit(0)).cast("bigint")
    return joined.select(
        "event_id",
        "name",
        "capacity",
        tickets.alias("tickets_sold"),
        ratio(tickets, F.col("capacity"), 4).alias("sell_through"),
    )


def outlier_sales(sales: DataFrame, factor: float = 2.0) -> DataFrame:
    """Sales whose price per ticket is more than ``factor`` times the show's
    median, or less than that part of it.

    ``sales`` holds valid sales with all their copies; a sale sent again with
    another amount is judged once for each.  The median is exact (the lower
    of two middle values) and taken from the number of sales at each price,
    so that a show with many sales makes few rows.
    """
    judged = ["transaction_id", "event_id", "quantity", "amount"]
    priced = sales.select(*judged).distinct().withColumn("ticket_price", F.col("amount") / F.col("quantity"))
    counts = priced.groupBy("event_id", "ticket_price").agg(F.count(F.lit(1)).alias("_n"))
    up_to = Window.partitionBy("event_id").orderBy("ticket_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        "event_id", "ticket_price", F.sum("_n").over(up_to).alias("_upto"), F.sum("_n").over(Window.partitionBy("event_id")).alias("_all")
    )
    upper = ranked.where(2 * F.col("_upto") >= F.col("_all"))
    median = upper.groupBy("event_id").agg(F.min("ticket_price").alias("median_price"))
    price, usual = F.col("ticket_price"), F.col("median_price")
    return (
        priced.join(median, "event_id")
        .where((price > factor * usual) | (price < usual / factor))
        .select(*judged, "ticket_price", "median_price")
    )

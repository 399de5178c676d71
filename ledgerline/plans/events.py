"""Commerce event statistics over ``shop_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import nan_to_null
from ledgerline.operators.scalars import one_row
from ledgerline.session import checkpointed, read_table

# Event types reported, compared as exact text.
REPORTED_TYPES = ["purchase", "refund"]


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_events")


def event_type_aggregate(events: DataFrame) -> DataFrame:
    """Unordered ``event_type, cnt, avg`` of purchase and refund rows.

    ``cnt`` counts rows with a non-null event id (replays each time); ``avg`` ignores
    null and NaN amounts. The type filter is pushed into the Parquet scan.
    """
    kept = events.where(F.col("event_type").isin(REPORTED_TYPES))
    return kept.groupBy("event_type").agg(
        F.count("event_id").alias("cnt"), F.avg(nan_to_null(F.col("amount"))).alias("avg")
    )


def event_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean amount of purchase and refund events, busiest type first."""
    return event_type_aggregate(load_events(spark, tables_dir)).orderBy(F.col("cnt").desc(), F.col("event_type"))


EVENT_TYPE_STATS_SQL = """
SELECT event_type, COUNT(event_id) AS cnt, AVG(CASE WHEN NOT isnan(amount) THEN amount END) AS avg
FROM shop_events WHERE event_type IN ('purchase', 'refund') GROUP BY event_type ORDER BY cnt DESC, event_type
"""


def cart_conversion_of(events: DataFrame) -> DataFrame:
    """Per day, cart events that led to a purchase by the same user within 24 hours.

    Purchases are reduced to the first and last of each user and day. A cart is converted
    if the last purchase of its day is not before it, or the first of the next day is at
    most 24 hours later. So carts and purchases meet by user and day, and a busy user's
    events are spread over days. Replayed rows count once.
    """
    day = F.to_date("event_time")
    carts = events.where(F.col("event_type") == "cart").distinct().withColumn("cart_date", day)
    bought = events.where(F.col("event_type") == "purchase").groupBy("user_id", day.alias("day")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    reachable = bought.select("user_id", F.inline(F.array(
        F.struct(F.col("day").alias("cart_date"), F.col("last").alias("same_day"), F.lit(None).cast("timestamp_ntz").alias("next_day")),
        F.struct(F.date_sub("day", 1).alias("cart_date"), F.lit(None).cast("timestamp_ntz").alias("same_day"), F.col("first").alias("next_day")),
    ))).groupBy("user_id", "cart_date").agg(F.max("same_day").alias("same_day"), F.max("next_day").alias("next_day"))
    within = (F.col("same_day") >= F.col("event_time")) | (F.col("next_day") <= F.col("event_time") + F.expr("INTERVAL 24 HOURS"))
    marked = carts.join(reachable, ["user_id", "cart_date"], "left").withColumn("ok", F.coalesce(within, F.lit(False)))
    return marked.groupBy("cart_date").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if("ok").alias("converted"),
        (100 * F.count_if("ok") / F.count(F.lit(1))).alias("conversion_rate"),
        F.sum(F.when(F.col("ok"), 0.0).otherwise(F.coalesce(nan_to_null(F.col("amount")), F.lit(0.0)))).alias("open_value"),
    )


def cart_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts per day, how many led to a purchase within 24 hours, and the value left open."""
    return cart_conversion_of(load_events(spark, tables_dir))


CART_CONVERSION_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_events WHERE event_type = 'cart'),
m AS (SELECT *, EXISTS (SELECT 1 FROM shop_events p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
                        AND p.event_time >= c.event_time AND p.event_time <= c.event_time + INTERVAL 24 HOUR) AS ok FROM c)
SELECT event_time::DATE AS cart_date, COUNT(*) AS carts, COUNT(*) FILTER (WHERE ok) AS converted,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE ok) / COUNT(*) AS conversion_rate,
       SUM(CASE WHEN ok OR amount IS NULL OR isnan(amount) THEN 0.0::DOUBLE ELSE amount END) AS open_value
FROM m GROUP BY 1
"""


def purchase_cohorts_of(events: DataFrame) -> DataFrame:
    """How many buyers of each first-purchase month buy in that and every later month.

    Replayed events count once. Purchases are summed by user and month first, so a busy buyer
    is combined before the shuffle and takes up one row a month after it.
    """
    bought = events.where(F.col("event_type") == "purchase").distinct()
    monthly = checkpointed(bought.groupBy("user_id", F.trunc("event_time", "month").alias("purchase_month")).agg(
        F.coalesce(F.sum(nan_to_null(F.col("amount"))), F.lit(0.0)).alias("amount")
    ))
    first = monthly.groupBy("user_id").agg(F.min("purchase_month").alias("cohort_month"))
    active = monthly.join(first, "user_id").groupBy("cohort_month", "purchase_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("amount").alias("amount")
    )
    latest = one_row(monthly.agg(F.max("purchase_month").alias("month")))["month"]
    months = F.explode(F.sequence("cohort_month", F.lit(latest).cast("date"), F.expr("INTERVAL 1 MONTH")))
    cohorts = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    every_month = cohorts.select("cohort_month", months.alias("purchase_month"), "cohort_size")
    buyers = F.coalesce("buyers", F.lit(0))
    return every_month.join(active, ["cohort_month", "purchase_month"], "left").select(
        "cohort_month", "purchase_month", "cohort_size", buyers.alias("buyers"),
        (100 * buyers / F.col("cohort_size")).alias("retention"), F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention and sales of buyers by the month of their first purchase."""
    return purchase_cohorts_of(load_events(spark, tables_dir))


PURCHASE_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_events WHERE event_type = 'purchase'),
m AS (SELECT user_id, date_trunc('month', event_time)::DATE AS purchase_month,
             COALESCE(SUM(CASE WHEN NOT isnan(amount) THEN amount END), 0) AS amount FROM p GROUP BY ALL),
u AS (SELECT user_id, MIN(purchase_month) AS cohort_month FROM m GROUP BY 1),
c AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM u GROUP BY 1),
g AS (SELECT cohort_month, cohort_size, unnest(generate_series(cohort_month::TIMESTAMP, (SELECT MAX(purchase_month) FROM m)::TIMESTAMP,
             INTERVAL 1 MONTH))::DATE AS purchase_month FROM c),
a AS (SELECT cohort_month, purchase_month, COUNT(*) AS buyers, SUM(amount) AS amount FROM m JOIN u USING (user_id) GROUP BY ALL)
SELECT cohort_month, purchase_month, cohort_size, COALESCE(buyers, 0) AS buyers, 100.0 * COALESCE(buyers, 0) / cohort_size AS retention,
       COALESCE(amount, 0) AS amount
FROM g LEFT JOIN a USING (cohort_month, purchase_month)
"""

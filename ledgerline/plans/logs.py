"""Access-log analytics over ``web_logs``, whose fields are all kept as text.

Counts use exact text: no trimming, case folding or parsing. The hour of a request is
characters 12-13 of its timestamp text, whatever the separator or zone suffix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.parse import iso_date_or_null
from ledgerline.functions.text import hour_from_text, starts_with_char
from ledgerline.operators.aggregates import top_k
from ledgerline.session import checkpointed, read_table
from ledgerline.sources.csv import read_text_csv

LOG_FIELDS = ["timestamp", "ip", "path", "status"]
LOG_SCHEMA = StructType([StructField(c, StringType()) for c in LOG_FIELDS])
# Length of the path and client rankings.
TOP_N = 5


def load_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with every field as text, as a CSV log read with a header would give."""
    df = read_table(spark, tables_dir, "web_logs")
    return df.select(*[F.col(c).cast("string").alias(c) for c in LOG_FIELDS])


def log_counts_of(logs: DataFrame) -> DataFrame:
    """Total and counts by status, path, ip and hour in one pass (grouping sets)."""
    keyed = logs.select("status", "path", "ip", hour_from_text(F.col("timestamp")).alias("hour"))
    counts = keyed.groupingSets(
        [["status"], ["path"], ["ip"], ["hour"], []], "status", "path", "ip", "hour"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.grouping("status").alias("_gs"), F.grouping("path").alias("_gp"),
        F.grouping("ip").alias("_gi"), F.grouping("hour").alias("_gh"),
    )
    dim = (
        F.when(F.col("_gs") == 0, F.lit("status"))
        .when(F.col("_gp") == 0, F.lit("path"))
        .when(F.col("_gi") == 0, F.lit("ip"))
        .when(F.col("_gh") == 0, F.lit("hour"))
        .otherwise(F.lit("total"))
    )
    value = F.coalesce(
        F.when(F.col("_gs") == 0, F.col("status")), F.when(F.col("_gp") == 0, F.col("path")),
        F.when(F.col("_gi") == 0, F.col("ip")), F.when(F.col("_gh") == 0, F.col("hour")),
    )
    return counts.select(dim.alias("dimension"), value.alias("value"), F.col("lines"))


def log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall total and counts by status, path, client IP and hour of day."""
    return log_counts_of(load_logs(spark, tables_dir))


LOG_COUNTS_SQL = """
SELECT 'total' AS dimension, NULL::VARCHAR AS value, COUNT(*) AS lines FROM web_logs
UNION ALL SELECT 'status', status, COUNT(*) FROM web_logs GROUP BY status
UNION ALL SELECT 'path', path, COUNT(*) FROM web_logs GROUP BY path
UNION ALL SELECT 'ip', ip, COUNT(*) FROM web_logs GROUP BY ip
UNION ALL SELECT 'hour', CASE WHEN length(timestamp) >= 13 THEN substr(timestamp, 12, 2) END, COUNT(*)
          FROM web_logs GROUP BY 2
"""


def requests_by_hour_of(logs: DataFrame) -> DataFrame:
    hour = hour_from_text(F.col("timestamp"))
    return (
        logs.select(hour.alias("hour")).where(F.col("hour").isNotNull())
        .groupBy("hour").agg(F.count(F.lit(1)).alias("requests")).orderBy("hour")
    )


def requests_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour of day across all dates, ascending hour."""
    return requests_by_hour_of(load_logs(spark, tables_dir))


REQUESTS_BY_HOUR_SQL = """
SELECT substr(timestamp, 12, 2) AS hour, COUNT(*) AS requests FROM web_logs
WHERE length(timestamp) >= 13 GROUP BY 1 ORDER BY 1
"""


def error_rate_of(logs: DataFrame) -> DataFrame:
    errors = F.count(F.when(starts_with_char(F.col("status"), "5"), F.lit(1)))
    return logs.agg(F.count(F.lit(1)).alias("total"), errors.alias("errors_5xx")).select(
        "total", "errors_5xx",
        F.when(F.col("total") > 0, F.lit(100.0) * F.col("errors_5xx") / F.col("total")).alias("error_rate_pct"),
    )


def error_rate_5xx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests with a 5xx status, in percent (status text as stored)."""
    return error_rate_of(load_logs(spark, tables_dir))


ERROR_RATE_5XX_SQL = """
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE starts_with(status, '5')) AS errors_5xx,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE starts_with(status, '5')) / COUNT(*) END AS error_rate_pct
FROM web_logs
"""


def top_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most requested paths (exact text), ties by path."""
    return top_k(load_logs(spark, tables_dir), "path", TOP_N, "requests").select("rank", "path", "requests")


TOP_PATHS_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, path))::INTEGER AS rank, path, COUNT(*) AS requests
FROM web_logs WHERE path IS NOT NULL GROUP BY path ORDER BY requests DESC, path LIMIT 5
"""


def top_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest client IPs (exact text), ties by IP."""
    return top_k(load_logs(spark, tables_dir), "ip", TOP_N, "requests").select("rank", "ip", "requests")


TOP_CLIENT_IPS_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, ip))::INTEGER AS rank, ip, COUNT(*) AS requests
FROM web_logs WHERE ip IS NOT NULL GROUP BY ip ORDER BY requests DESC, ip LIMIT 5
"""


def log_report_of(logs: DataFrame) -> DataFrame:
    """Report rows ``section, item, rank, value``: total, 5xx rate, top paths, hours, top IPs.

    All sections come from one reading of the log. Paths and clients are ranked within the
    counts; only the first rows of each task reach the ranking. Hours and statuses are ranked by
    themselves, so all of them stay.
    """
    counts = log_counts_of(logs)
    dimension, value = F.col("dimension"), F.col("value")
    alone = F.when(dimension.isin("hour", "status"), value)
    place = F.row_number().over(Window.partitionBy(dimension, alone).orderBy(F.col("lines").desc(), value))
    first = counts.where(value.isNotNull() | (dimension == "total")).withColumn("place", place).where(F.col("place") <= TOP_N)
    listed = dimension.isin("path", "ip", "hour")
    # An empty log has no counts at all, but a total.
    nothing = logs.sparkSession.range(1).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("lines"), F.lit(1).alias("place")
    )
    sums = first.unionByName(nothing).groupBy(
        F.when(dimension == "hour", "hour").when(listed, F.concat(F.lit("top_"), dimension)).otherwise("total").alias("section"),
        F.when(listed, value).alias("item"),
        F.when(dimension.isin("path", "ip"), F.col("place")).alias("rank"),
    ).agg(
        F.sum(F.when(dimension != "status", F.col("lines")).otherwise(0)).alias("lines"),
        F.sum(F.when((dimension == "status") & starts_with_char(value, "5"), F.col("lines")).otherwise(0)).alias("errors"),
    )
    rate = F.when(F.col("lines") > 0, F.lit(100.0) * F.col("errors") / F.col("lines"))
    row = F.struct("section", "item", "rank", F.col("lines").cast("double").alias("value"))
    error_row = F.struct(F.lit("error_rate_5xx").alias("section"), "item", "rank", rate.alias("value"))
    return sums.select(F.inline(F.when(F.col("section") == "total", F.array(row, error_row)).otherwise(F.array(row))))


def log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log report: total, 5xx rate, top paths, hourly counts and top IPs."""
    return log_report_of(load_logs(spark, tables_dir))


LOG_REPORT_SQL = f"""
SELECT 'total' AS section, NULL::VARCHAR AS item, NULL::INTEGER AS rank, COUNT(*)::DOUBLE AS value FROM web_logs
UNION ALL
SELECT 'error_rate_5xx', NULL, NULL,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE starts_with(status, '5')) / COUNT(*) END FROM web_logs
UNION ALL
SELECT 'top_path', path, rank, requests::DOUBLE FROM ({TOP_PATHS_SQL})
UNION ALL
SELECT 'hour', hour, NULL, requests::DOUBLE FROM ({REQUESTS_BY_HOUR_SQL})
UNION ALL
SELECT 'top_ip', ip, rank, requests::DOUBLE FROM ({TOP_CLIENT_IPS_SQL})
"""


def path_key(path):
    """A page key: lower case, without a trailing slash (the root stays '/')."""
    low = F.lower(path)
    return F.when(low.endswith("/") & (F.length(low) > 1), low.substr(F.lit(1), F.length(low) - 1)).otherwise(low)


def log_path_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages requested under several spellings (case or a trailing slash): the page key,
    its distinct spellings and the lines of all of them together."""
    logs = load_logs(spark, tables_dir).where(F.col("path").isNotNull())
    keyed = logs.select(path_key(F.col("path")).alias("page"), "path")
    per = keyed.groupBy("page").agg(
        F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set("path")).alias("spellings")
    )
    return per.where(F.size("spellings") > 1).select("page", F.size("spellings").cast("long").alias("variants"), "spellings", "lines")


LOG_PATH_VARIANTS_SQL = """
WITH k AS (SELECT CASE WHEN lower(path) LIKE '%/' AND length(path) > 1 THEN substr(lower(path), 1, length(path) - 1)
                       ELSE lower(path) END AS page, path FROM web_logs WHERE path IS NOT NULL)
SELECT page, COUNT(DISTINCT path) AS variants, list_sort(list(DISTINCT path)) AS spellings, COUNT(*) AS lines
FROM k GROUP BY page HAVING COUNT(DISTINCT path) > 1
"""


def ingest_exports(spark: SparkSession, exports: list[str], table: str) -> DataFrame:
    """Loads CSV exports of the access log into a new table divided by day; returns the table.

    Each export is a file, or a folder of files written alike, with a header of its own.
    A line's day is the start of its timestamp text; lines without a valid date share the
    null day. Fails when the table holds another number of lines than the exports.
    """
    lines = reduce(DataFrame.unionByName, [read_text_csv(spark, path, LOG_FIELDS) for path in exports])
    dated = lines.withColumn("log_date", iso_date_or_null(F.substring("timestamp", 1, 10)))
    # Gathers each day into few files and splits very busy days.
    dated.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(table)
    stored = spark.read.schema(dated.schema).parquet(table)
    if stored.count() != lines.count():
        raise RuntimeError(f"{table} does not hold as many lines as the exports")
    return stored


def daily_traffic(logs: DataFrame) -> DataFrame:
    """Requests, answers with a 5xx status and different clients per ``log_date``."""
    return logs.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(starts_with_char(F.col("status"), "5")).alias("server_errors"),
        F.count_distinct(F.when(F.col("ip") != "", F.col("ip"))).alias("clients"),
    )


VISIT_GAP_SECONDS = 30 * 60
_DATE_AND_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def logged_second(timestamp: Column) -> Column:
    """Seconds from 1970 to the date and time that a log line begins with, zones ignored.

    Null unless the first 19 characters are an existing date and time, a space or T between.
    """
    text = F.left(timestamp, F.lit(19))
    part = [F.substring(text, at, 2).cast("int") for at in (12, 15, 18)]
    seconds = F.datediff(F.left(text, F.lit(10)).try_cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86_400
    return F.when(text.rlike(_DATE_AND_TIME), seconds + part[0] * 3_600 + part[1] * 60 + part[2])


def visits(logs: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """(ip, start, last, requests, errors) of each visit, times in seconds.

    A visit ends where a client stays away for more than ``gap`` seconds. A client's lines are
    combined by second and ordered day by day, and days are joined by their last request and
    their last visit's start. So the busiest client takes up at most a day's seconds in one
    place.
    """
    time = logged_second(F.col("timestamp"))
    errors = F.count(F.when(F.col("status").startswith("5"), 1)).alias("errors")
    seconds = logs.where("ip != ''").select("ip", time.alias("t"), "status").where("t is not null").groupBy("ip", "t").agg(
        F.count(F.lit(1)).alias("requests"), errors
    ).withColumn("day", F.floor(F.col("t") / 86_400))
    in_day = Window.partitionBy("ip", "day").orderBy("t")
    before = F.lag("t").over(in_day)
    # The first request of a day may continue a visit, which only the days before can tell.
    marked = checkpointed(seconds.withColumn("start", F.when(F.col("t") - before > gap, F.col("t"))).withColumn(
        "start", F.last("start", ignorenulls=True).over(in_day)
    ))
    days = marked.groupBy("ip", "day").agg(F.min("t").alias("first"), F.max("t").alias("end"), F.max("start").alias("last_start"))
    by_day = Window.partitionBy("ip").orderBy("day")
    continues = F.coalesce(F.col("first") - F.lag("end").over(by_day) <= gap, F.lit(False))
    days = days.withColumn("opening", F.when(~continues, F.col("first"))).withColumn(
        "closing", F.coalesce("last_start", "opening")
    )
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ip", "day", F.coalesce("opening", F.last("closing", ignorenulls=True).over(earlier)).alias("opening"))
    placed = marked.join(days, ["ip", "day"]).withColumn("start", F.coalesce("start", "opening"))
    return placed.groupBy("ip", "start").agg(
        F.max("t").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
    )


def site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per day: their number, requests, mean length and those that met a server error."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("start") / 86_400).cast("int"))
    return visits(load_logs(spark, tables_dir)).groupBy(day.alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("requests").alias("requests"),
        F.count(F.when(F.col("requests") == 1, 1)).alias("single_request_visits"),
        F.avg(F.col("last") - F.col("start")).alias("mean_seconds"), F.count(F.when(F.col("errors") > 0, 1)).alias("error_visits"),
    )


SITE_VISITS_SQL = """
WITH l AS (SELECT ip, status, CASE WHEN regexp_matches(left("timestamp", 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
                                   THEN TRY_STRPTIME(replace(left("timestamp", 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
           FROM web_logs WHERE ip != ''),
b AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM l WHERE t IS NOT NULL),
n AS (SELECT *, SUM(opens) OVER (PARTITION BY ip ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM b),
v AS (SELECT MIN(t) AS first, MAX(t) AS last, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status LIKE '5%') AS errors FROM n GROUP BY ip, visit)
SELECT first::DATE AS visit_date, COUNT(*) AS visits, SUM(requests)::BIGINT AS requests, COUNT(*) FILTER (WHERE requests = 1) AS single_request_visits,
       AVG(epoch(last) - epoch(first)) AS mean_seconds, COUNT(*) FILTER (WHERE errors > 0) AS error_visits
FROM v GROUP BY 1
"""

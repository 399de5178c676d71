"""Flattening of collected country, IP and weather API responses (``weather_payloads``).

Each payload holds three raw JSON responses. The output has one row per forecast hour
per payload, repeating the country and IP attributes, ready to be saved for analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import parse_json_or_null
from ledgerline.session import checkpointed, read_table, run_concurrently, run_dir, spread

# Forecast hours are local times written as YYYY-MM-DDTHH:MM; they are read without a
# zone, so the session time zone never shifts them.
FORECAST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
COUNTRY_SCHEMA = "name string, code string, capital string, population long, area_km2 double"
IP_SCHEMA = "ip string, country string, city string, timezone string"
OUTPUT_COLUMNS = [
    "payload_id", "location_id", "country_name", "country_code", "capital", "population", "area_km2",
    "ip", "ip_country", "ip_city", "ip_timezone", "forecast_time", "temperature_c", "precipitation_probability",
]


def load_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_payloads")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parsed responses plus ``skip_reason`` (null for usable payloads)."""
    fc = parse_json_or_null(F.col("forecast_json"))
    times = F.try_variant_get(fc, "$.hourly.time", "array<string>")
    return payloads.select(
        "payload_id", "location_id",
        F.from_json(F.col("country_json"), COUNTRY_SCHEMA).alias("country"),
        F.from_json(F.col("ip_json"), IP_SCHEMA).alias("ipinfo"),
        times.alias("times"),
        F.try_variant_get(fc, "$.hourly.temperature_2m", "array<double>").alias("temps"),
        F.try_variant_get(fc, "$.hourly.precipitation_probability", "array<int>").alias("probs"),
        F.when(fc.isNull(), F.lit("forecast is not valid JSON"))
        .when(times.isNull(), F.lit("forecast has no hourly times")).alias("skip_reason"),
    )


def flatten_hours(parsed: DataFrame) -> DataFrame:
    """One row per hourly time; a missing or null element of another array gives null."""
    usable = parsed.where(F.col("skip_reason").isNull())
    return usable.select(
        "payload_id", "location_id", "country", "ipinfo", "temps", "probs",
        F.posexplode("times").alias("_i", "_t"),
    ).select(
        "payload_id", "location_id",
        F.col("country.name").alias("country_name"), F.col("country.code").alias("country_code"),
        F.col("country.capital").alias("capital"), F.col("country.population").alias("population"),
        F.col("country.area_km2").alias("area_km2"),
        F.col("ipinfo.ip").alias("ip"), F.col("ipinfo.country").alias("ip_country"),
        F.col("ipinfo.city").alias("ip_city"), F.col("ipinfo.timezone").alias("ip_timezone"),
        F.when(F.col("_t").rlike(FORECAST_TIME_PATTERN), F.col("_t").try_cast("timestamp_ntz")).alias("forecast_time"),
        F.get(F.col("temps"), F.col("_i")).alias("temperature_c"),
        F.get(F.col("probs"), F.col("_i")).alias("precipitation_probability"),
    )


def weather_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly forecast rows with country and IP attributes, saved as CSV and Parquet.

    Payloads with an unusable forecast are listed with their reason beside the output.
    """
    parsed = checkpointed(parse_payloads(spread(load_payloads(spark, tables_dir))))
    out = run_dir(spark, "weather_collection")
    hours = flatten_hours(parsed).select(*OUTPUT_COLUMNS)
    run_concurrently([
        lambda: parsed.where(F.col("skip_reason").isNotNull()).select("payload_id", "skip_reason").write.json(f"{out}/skipped"),
        lambda: hours.write.parquet(f"{out}/hourly_parquet"),
        lambda: hours.write.option("header", "true").option("escape", '"').csv(f"{out}/hourly_csv"),
    ])
    return spark.read.parquet(f"{out}/hourly_parquet").select(*OUTPUT_COLUMNS)


def latest_forecasts(hours: DataFrame, payloads: DataFrame) -> DataFrame:
    """One forecast per (location, hour): the one from the most recently collected payload.

    Payloads of the same location overlap in the hours they forecast; the newest wins
    (ties by payload id). An aggregate picks it, so no location is sorted in one task.
    """
    stamped = hours.join(payloads.select("payload_id", "collected_at"), "payload_id")
    best = F.max(F.struct("collected_at", "payload_id", "temperature_c", "precipitation_probability"))
    return stamped.groupBy("location_id", "forecast_time").agg(best.alias("_b")).select(
        "location_id", "forecast_time", F.col("_b.temperature_c").alias("temperature_c"),
        F.col("_b.precipitation_probability").alias("precipitation_probability"),
    )


# Hours whose precipitation probability is at least this percentage count as wet.
WET_HOUR_PROBABILITY = 50


def weather_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and forecast day: hours, minimum, maximum and mean temperature, and
    the share of hours with a precipitation probability of 50% or more, using the latest
    forecast of each hour."""
    payloads = load_payloads(spark, tables_dir)
    hours = flatten_hours(parse_payloads(spread(payloads)))
    latest = latest_forecasts(hours, payloads)
    p = F.col("precipitation_probability")
    return latest.groupBy("location_id", F.to_date("forecast_time").alias("forecast_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature_c").alias("temp_min"),
        F.max("temperature_c").alias("temp_max"),
        F.avg("temperature_c").alias("temp_mean"),
        F.try_divide(F.count(F.when(p >= WET_HOUR_PROBABILITY, 1)), F.count(p)).alias("wet_hour_share"),
    )


WEATHER_COLLECTION_SQL = """
WITH w AS (SELECT payload_id, location_id, country_json, ip_json,
                  json_transform(forecast_json, '{"hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"],
                                                   "precipitation_probability": ["INTEGER"]}}') AS fc
           FROM weather_payloads WHERE json_valid(forecast_json)),
h AS (SELECT w.*, generate_subscripts(fc.hourly.time, 1) AS i FROM w WHERE fc.hourly.time IS NOT NULL)
SELECT payload_id, location_id,
       json_extract_string(country_json, '$.name') AS country_name, json_extract_string(country_json, '$.code') AS country_code,
       json_extract_string(country_json, '$.capital') AS capital, json_extract(country_json, '$.population')::BIGINT AS population,
       json_extract(country_json, '$.area_km2')::DOUBLE AS area_km2,
       json_extract_string(ip_json, '$.ip') AS ip, json_extract_string(ip_json, '$.country') AS ip_country,
       json_extract_string(ip_json, '$.city') AS ip_city, json_extract_string(ip_json, '$.timezone') AS ip_timezone,
       strptime(fc.hourly.time[i], '%Y-%m-%dT%H:%M') AS forecast_time,
       fc.hourly.temperature_2m[i] AS temperature_c, fc.hourly.precipitation_probability[i] AS precipitation_probability
FROM h
"""


WEATHER_DAILY_SUMMARY_SQL = """
WITH w AS (SELECT payload_id, location_id, collected_at,
                  json_transform(forecast_json, '{"hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"],
                                                   "precipitation_probability": ["INTEGER"]}}') AS fc
           FROM weather_payloads WHERE json_valid(forecast_json)),
h AS (SELECT w.*, generate_subscripts(fc.hourly.time, 1) AS i FROM w WHERE fc.hourly.time IS NOT NULL),
r AS (SELECT location_id, strptime(fc.hourly.time[i], '%Y-%m-%dT%H:%M') AS forecast_time,
             collected_at, payload_id, fc.hourly.temperature_2m[i] AS t, fc.hourly.precipitation_probability[i] AS p FROM h),
latest AS (SELECT location_id, forecast_time, arg_max(t, (collected_at, payload_id)) AS t,
                  arg_max(p, (collected_at, payload_id)) AS p
           FROM r GROUP BY location_id, forecast_time)
SELECT location_id, forecast_time::DATE AS forecast_date, COUNT(*) AS hours, MIN(t) AS temp_min, MAX(t) AS temp_max,
       AVG(t) AS temp_mean,
       CASE WHEN COUNT(p) = 0 THEN NULL ELSE (COUNT(*) FILTER (WHERE p >= 50))::DOUBLE / COUNT(p) END AS wet_hour_share
FROM latest GROUP BY location_id, forecast_time::DATE
"""

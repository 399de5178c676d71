"""A published catalogue of products, merged month by month from a recurring collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import parse_json_or_null
from ledgerline.functions.text import normalize_text
from ledgerline.operators.records import validate
from ledgerline.plans.products import PRODUCT_FIELDS, logged_price
from ledgerline.session import checkpointed, read_table, run_dir, spread
from ledgerline.sources.published import Published

CATALOG_COLUMNS = ["product_id", "request_id", "requested_at", "name", "category", "price", "first_seen"]
DESCRIPTION_FIELDS = tuple(f for f in PRODUCT_FIELDS if f.name != "price")


def checked_fetches(log: DataFrame) -> DataFrame:
    """Successful fetches with name, category and price, and the errors that make some invalid."""
    fetched = log.where("http_status = 200").select("product_id", "request_id", "requested_at", "body").distinct()
    records = spread(fetched).withColumn("record", parse_json_or_null(F.col("body")))
    checked = validate(records, "record", DESCRIPTION_FIELDS).withColumn("price", logged_price(F.col("body")))

    def error(location: str, kind: str) -> Column:
        return F.array(F.struct(F.lit(location).alias("loc"), F.lit(kind).alias("kind")))

    errors = F.when(F.col("record").isNull(), error("record", "json")).when(
        F.col("price").isNull(), F.concat("errors", error("price", "range"))
    ).otherwise(F.col("errors"))
    return checked.select(
        "product_id", "request_id", "requested_at", "body", F.col("typed.name").alias("name"),
        normalize_text(F.col("typed.category")).alias("category"), "price", errors.alias("errors"),
    )


def newest_records(records: DataFrame) -> DataFrame:
    """One row per product: its newest record and when it was first seen.

    ``records`` may hold catalogue rows beside new ones. Only the largest and the smallest time
    of a product count, so records can be merged in any order and any number of times.
    """
    newest = F.max(F.struct("requested_at", "request_id", "name", "category", "price")).alias("newest")
    merged = records.groupBy("product_id").agg(newest, F.min("first_seen").alias("first_seen"))
    return merged.select("product_id", "newest.*", "first_seen").select(*CATALOG_COLUMNS)


def merge_fetches(catalog: Published, log: DataFrame) -> int:
    """Merges the fetches of ``log`` into the published catalogue and returns its new version.

    Invalid fetches are published beside the catalogue, in ``rejects``, with their errors.
    """
    version = catalog.latest()
    checked = checkpointed(checked_fetches(log))
    valid = checked.where(F.size("errors") == 0).withColumn("first_seen", F.col("requested_at")).select(*CATALOG_COLUMNS)
    rejects = checked.where(F.size("errors") > 0).select("product_id", "request_id", "requested_at", "body", "errors")
    if version is not None:
        valid = valid.unionByName(catalog.read("products", version))
        rejects = rejects.unionByName(catalog.read("rejects", version)).dropDuplicates(["request_id"])
    return catalog.publish({"products": newest_records(valid), "rejects": rejects}, replacing=version)


def refresh_by_month(catalog: Published, log: DataFrame) -> None:
    """Takes in a log month by month, one published version each."""
    months = log.select(F.trunc("requested_at", "month").alias("month")).distinct().orderBy("month").collect()
    for month in (r.month for r in months if r.month is not None):
        start = F.lit(month).cast("timestamp_ntz")
        in_month = (F.col("requested_at") >= start) & (F.col("requested_at") < start + F.expr("INTERVAL 1 MONTH"))
        merge_fetches(catalog, log.where(in_month))


def product_catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after every month of the recurring collection has been merged into it."""
    catalog = Published(spark, run_dir(spark, "product_catalog"))
    log = read_table(spark, tables_dir, "product_refetch_log")
    refresh_by_month(catalog, log)
    if catalog.latest() is None:
        merge_fetches(catalog, log)
    return catalog.read("products")


PRODUCT_CATALOG_REFRESH_SQL = r"""
WITH f AS (SELECT DISTINCT product_id, request_id, requested_at, body FROM product_refetch_log
           WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
j AS (SELECT *, json_type(body, '$.price') AS kind, trim(json_extract_string(body, '$.price')) AS txt,
             json_type(body, '$.id') AS id_kind, json_extract_string(body, '$.id') AS id_txt FROM f),
p AS (SELECT *, CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (kind = 'VARCHAR' AND regexp_matches(txt, '^([0-9]+[.]?[0-9]*|[.][0-9]+)$'))
                     THEN TRY_CAST(txt AS DOUBLE) END AS price FROM j),
v AS (SELECT product_id, request_id, requested_at, json_extract_string(body, '$.name') AS name, price,
             lower(regexp_replace(json_extract_string(body, '$.category'), '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g')) AS category
      FROM p
      WHERE price > 0 AND json_type(body, '$.name') = 'VARCHAR' AND json_type(body, '$.category') = 'VARCHAR'
        AND (id_kind IN ('UBIGINT', 'BIGINT') OR (id_kind = 'DOUBLE' AND id_txt::DOUBLE = floor(id_txt::DOUBLE))
             OR (id_kind = 'VARCHAR' AND regexp_matches(id_txt, '^[+-]?[0-9]+$')))),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY requested_at DESC, request_id DESC) AS place,
             min(requested_at) OVER (PARTITION BY product_id) AS first_seen FROM v)
SELECT product_id, request_id, requested_at, name, category, price, first_seen FROM r WHERE place = 1
"""

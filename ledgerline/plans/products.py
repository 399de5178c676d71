"""Product extraction from the fetch log: outcomes, dead letters, validation and loading.

``product_fetch_log`` holds one row per fetch attempt of a product record (rows logged
twice are exact copies). A product is collected when some attempt returned HTTP 200;
its record is the body of the lowest such attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parse import parse_json_or_null
from ledgerline.functions.text import normalize_text, strip_space
from ledgerline.operators.records import INTEGER_TYPES, Field, validate
from ledgerline.operators.run_summary import store_summary
from ledgerline.session import checkpointed, read_table, run_dir, spread

PRODUCT_FIELDS = (
    Field("id", "int"),
    Field("name", "str"),
    Field("category", "str"),
    Field("price", "float", gt=0),
)
PRODUCT_SCHEMA = "id long, name string, category string, price double"
# CSV options that keep text exactly: RFC 4180 quote doubling, no trimming on write, and
# an explicit null marker so that an empty text ("") reads back as empty, not null.
NULL_MARKER = "\\N"
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "nullValue": NULL_MARKER,
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "nullValue": NULL_MARKER, "inferSchema": "true", "multiLine": "true"}


def load_fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_fetch_log")


def fetch_outcomes(log: DataFrame) -> DataFrame:
    """Per product: ``product_id, ok, attempts, error, body``.

    One aggregate per product: the lowest successful attempt and its body, the number of
    distinct attempts, and the last failed attempt's error and status. Duplicate log rows
    change none of these.
    """
    ok = F.col("http_status") == 200
    failed = ~F.coalesce(ok, F.lit(False))
    per = log.groupBy("product_id").agg(
        F.min(F.when(ok, F.struct(F.col("attempt").alias("a"), F.col("body").alias("b")))).alias("_first_ok"),
        F.count_distinct("attempt").alias("_tries"),
        F.max(F.when(failed, F.struct(F.col("attempt").alias("a"), F.col("error").alias("e"), F.col("http_status").alias("s")))).alias("_last_fail"),
    )
    is_ok = F.col("_first_ok").isNotNull()
    error = F.concat_ws(
        "; ",
        F.concat(F.lit("attempt "), F.col("_last_fail.a").cast("string")),
        F.coalesce(F.col("_last_fail.e"), F.lit("no error text")),
        F.concat(F.lit("http_status "), F.coalesce(F.col("_last_fail.s").cast("string"), F.lit("none (timeout)"))),
    )
    return per.select(
        "product_id",
        is_ok.alias("ok"),
        F.when(is_ok, F.col("_first_ok.a")).otherwise(F.col("_tries")).cast("int").alias("attempts"),
        F.when(~is_ok, error).alias("error"),
        F.col("_first_ok.b").alias("body"),
    )


def fetch_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcome per product; products failing every attempt become dead letters."""
    outcomes = checkpointed(fetch_outcomes(load_fetch_log(spark, tables_dir)))
    out = run_dir(spark, "fetch_collector")
    outcomes.where(~F.col("ok")).select(F.col("product_id").alias("id"), "error").write.json(f"{out}/dead_letters")
    outcomes.where("ok").select("product_id", "attempts", "body").write.parquet(f"{out}/collected")
    return outcomes.select("product_id", "ok", "attempts", "error")


def validate_products(outcomes: DataFrame) -> DataFrame:
    """Collected products with their parsed record, errors and validity."""
    collected = spread(outcomes.where("ok").select("product_id", "body")).select(
        "product_id", parse_json_or_null(F.col("body")).alias("record")
    )
    checked = validate(collected, "record", PRODUCT_FIELDS)
    errs = F.when(F.col("record").isNull(), F.array(F.struct(F.lit("record").alias("loc"), F.lit("json").alias("kind")))).otherwise(
        F.col("errors")
    )
    return checked.withColumn("errors", errs).withColumn("is_valid", F.size("errors") == 0)


def valid_products(validated: DataFrame) -> DataFrame:
    typed = F.col("typed")
    return validated.where("is_valid").select(
        typed["id"].alias("id"), typed["name"].alias("name"), normalize_text(typed["category"]).alias("category"),
        typed["price"].alias("price"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, text_columns: Sequence[str] = ()) -> DataFrame:
    """A headed CSV with inferred types, but for ``text_columns``, whose values may be all digits."""
    found = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    kept = T.StructType([T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType) for f in found.schema])
    return spark.read.options(**CSV_READ_OPTIONS).schema(kept).csv(path)


def product_etl_run(log: DataFrame, out: str) -> DataFrame:
    """Extract, validate and load; verifies every count law and returns valid products.

    The run's counts are stored beside its outputs, in ``summary``.
    """
    spark = log.sparkSession
    outcomes = checkpointed(fetch_outcomes(log))
    validated = checkpointed(validate_products(outcomes))
    valid = valid_products(validated)
    outcomes.where(~F.col("ok")).select(F.col("product_id").alias("id"), "error").write.json(f"{out}/dead_letters")
    validated.where(~F.col("is_valid")).select(
        "product_id", F.to_json(F.col("record")).alias("raw_record"), "errors"
    ).write.json(f"{out}/rejects")
    write_csv(valid, f"{out}/products_csv")
    valid.write.parquet(f"{out}/products_parquet")
    saved = spark.read.parquet(f"{out}/products_parquet")
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("products"), F.count(F.when(F.col("ok"), 1)).alias("collected"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
    ).collect()[0]
    v = validated.agg(F.count(F.when(F.col("is_valid"), 1)).alias("valid"), F.count(F.when(~F.col("is_valid"), 1)).alias("invalid")).collect()[0]
    saved_count, roundtrip = valid.count(), saved.count()
    if counts["collected"] + counts["failed"] != counts["products"]:
        raise RuntimeError("collected plus failed differs from products")
    if v["valid"] + v["invalid"] != counts["collected"]:
        raise RuntimeError("valid plus invalid differs from collected")
    if saved_count != roundtrip:
        raise RuntimeError(f"Parquet round trip lost rows: wrote {saved_count}, read {roundtrip}")
    store_summary(spark, f"{out}/summary", "product_etl", {
        "collected": counts["collected"], "extract_failed": counts["failed"], "valid": v["valid"], "invalid": v["invalid"],
        "saved_count": saved_count, "roundtrip_count": roundtrip,
    })
    return saved.select("id", "name", "category", "price")


def product_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products extracted from the fetch log, validated and loaded to CSV and Parquet."""
    return product_etl_run(load_fetch_log(spark, tables_dir), run_dir(spark, "product_etl"))


def row_checksum(df: DataFrame, cols: list[str]) -> tuple[int, int]:
    """Row count and an order-independent sum of row hashes, in one pass without a shuffle."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).alias("h")).collect()[0]
    return r["n"], r["h"]


def csv_roundtrip(df: DataFrame, path: str, schema: str = PRODUCT_SCHEMA) -> DataFrame:
    """Writes ``df`` as headed CSV to a new folder, reads it back with inferred types and
    fails unless the rows read back equal the rows written: the same count and the same
    multiset of row hashes, which also requires the same column types."""
    spark = df.sparkSession
    write_csv(df, path)
    cols = [c.split()[0] for c in schema.split(", ")]
    types = [c.split()[1] for c in schema.split(", ")]
    back = read_csv_inferred(spark, path, [c for c, t in zip(cols, types) if t == "string"])
    typed = back.select(*[F.col(c).cast(t).alias(c) for c, t in zip(cols, types)])
    if row_checksum(df, cols) != row_checksum(typed, cols):
        raise RuntimeError("CSV round trip changed rows")
    return typed


def csv_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid products written as CSV with a header and read back unchanged."""
    outcomes = fetch_outcomes(load_fetch_log(spark, tables_dir))
    valid = checkpointed(valid_products(validate_products(outcomes)))
    return csv_roundtrip(valid, f"{run_dir(spark, 'csv_sink_roundtrip')}/products_csv")


def normalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized form of each raw category text of successful product bodies."""
    log = load_fetch_log(spark, tables_dir).where(F.col("http_status") == 200)
    rec = parse_json_or_null(F.col("body"))
    cat = F.variant_get(rec, "$.category", "variant")
    raw = F.when(F.schema_of_variant(rec).startswith("OBJECT") & (F.schema_of_variant(cat) == "STRING"), F.try_variant_get(cat, "$", "string"))
    cats = log.select("product_id", raw.alias("raw_category")).where(F.col("raw_category").isNotNull())
    return cats.groupBy("raw_category").agg(F.count_distinct("product_id").alias("products")).select(
        "raw_category", normalize_text(F.col("raw_category")).alias("normalized"), "products"
    )


NORMALIZE_CATEGORIES_SQL = r"""
WITH ok AS (SELECT product_id, body FROM product_fetch_log WHERE http_status = 200 AND json_valid(body)),
c AS (SELECT product_id, json_extract_string(body, '$.category') AS raw_category FROM ok
      WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.category') = 'VARCHAR')
SELECT raw_category, lower(regexp_replace(raw_category, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g')) AS normalized,
       COUNT(DISTINCT product_id) AS products
FROM c GROUP BY raw_category
"""


PRODUCT_ETL_SQL = r"""
WITH first_ok AS (SELECT product_id, arg_min(body, attempt) AS body FROM product_fetch_log
                  WHERE http_status = 200 GROUP BY product_id),
j AS (SELECT product_id, body FROM first_ok WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (SELECT product_id,
             json_type(body, '$.id') AS tid, json_extract(body, '$.id') AS vid, json_extract_string(body, '$.id') AS sid,
             json_type(body, '$.name') AS tname, json_extract_string(body, '$.name') AS name,
             json_type(body, '$.category') AS tcat, json_extract_string(body, '$.category') AS category,
             json_type(body, '$.price') AS tprice, json_extract_string(body, '$.price') AS sprice
      FROM j),
v AS (SELECT *,
             CASE WHEN tid IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(vid AS BIGINT)
                  WHEN tid = 'DOUBLE' AND TRY_CAST(vid AS DOUBLE) = floor(TRY_CAST(vid AS DOUBLE)) THEN TRY_CAST(TRY_CAST(vid AS DOUBLE) AS BIGINT)
                  WHEN tid = 'VARCHAR' AND regexp_matches(sid, '^[+-]?[0-9]+$') THEN TRY_CAST(sid AS BIGINT) END AS id,
             CASE WHEN tprice IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(sprice AS DOUBLE)
                  WHEN tprice = 'VARCHAR' AND regexp_matches(sprice, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN TRY_CAST(sprice AS DOUBLE) END AS price
      FROM f)
SELECT id, name, lower(regexp_replace(category, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g')) AS category, price
FROM v
WHERE id IS NOT NULL AND tname = 'VARCHAR' AND tcat = 'VARCHAR' AND price IS NOT NULL AND NOT isnan(price) AND price > 0
"""


# Text that counts as a price: digits with an optional fraction.
PLAIN_DECIMAL = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def logged_price(body: Column) -> Column:
    """The price in a logged JSON body if it is a number above 0 or text of one, else null."""
    price = F.try_variant_get(parse_json_or_null(body), "$.price", "variant")
    kind = F.schema_of_variant(price)
    text = strip_space(F.try_variant_get(price, "$", "string"))
    number = F.when(kind == "STRING", F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))).when(
        kind.isin(INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.try_variant_get(price, "$", "double")
    )
    return F.when(number > 0, number)


def price_history(log: DataFrame) -> DataFrame:
    """Every successful fetch with its price, the last known price before it and the change.

    A product's fetches are ordered day by day: windows cover one product and day, and what
    a day starts with comes from the last prices of the days before. So a product fetched
    very often is spread over its days. Fetches logged twice count once.
    """
    fetches = log.where(F.col("http_status") == 200).select("product_id", "request_id", "requested_at", "body").distinct()
    priced = checkpointed(spread(fetches).select(
        "product_id", "request_id", "requested_at", logged_price(F.col("body")).alias("price"), F.to_date("requested_at").alias("_day")
    ))
    order = F.struct("requested_at", "request_id")
    days = priced.groupBy("product_id", "_day").agg(F.max_by("price", F.when(F.col("price").isNotNull(), order)).alias("_close"))
    earlier = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("product_id", "_day", F.last("_close", ignorenulls=True).over(earlier).alias("_open"))
    before = Window.partitionBy("product_id", "_day").orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    out = priced.join(opening, ["product_id", "_day"]).withColumn(
        "previous_price", F.coalesce(F.last("price", ignorenulls=True).over(before), F.col("_open"))
    )
    return out.select(
        "product_id", "request_id", "requested_at", "price", "previous_price", (F.col("price") - F.col("previous_price")).alias("price_change")
    )


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of all successful fetches of the recurring price collection, over time."""
    return price_history(read_table(spark, tables_dir, "product_refetch_log"))


PRODUCT_PRICE_HISTORY_SQL = r"""
WITH f AS (SELECT DISTINCT product_id, request_id, requested_at, body FROM product_refetch_log WHERE http_status = 200),
j AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body, '$.price') END AS kind,
             CASE WHEN json_valid(body) THEN trim(json_extract_string(body, '$.price')) END AS txt FROM f),
p AS (SELECT *, CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (kind = 'VARCHAR' AND regexp_matches(txt, '^([0-9]+[.]?[0-9]*|[.][0-9]+)$'))
                     THEN TRY_CAST(txt AS DOUBLE) END AS number FROM j),
q AS (SELECT product_id, request_id, requested_at, CASE WHEN number > 0 THEN number END AS price FROM p)
SELECT product_id, request_id, requested_at, price,
       LAST_VALUE(price IGNORE NULLS) OVER w AS previous_price, price - LAST_VALUE(price IGNORE NULLS) OVER w AS price_change
FROM q WINDOW w AS (PARTITION BY product_id ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

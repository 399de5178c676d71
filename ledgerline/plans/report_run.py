"""All regular reports in one run, straight from CSV exports, published in one place."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import churn, events, logs, report, retail
from ledgerline.session import checkpointed, run_dir
from ledgerline.sources.csv import read_typed_csv
from ledgerline.sources.published import Published

# Columns of the exports that the reports start from.
EXPORTS = {
    "web_logs": {"timestamp": "string", "ip": "string", "path": "string", "status": "string"},
    "shop_events": {
        "event_id": "long", "event_time": "timestamp_ntz", "user_id": "long", "event_type": "string", "amount": "double",
    },
    "raw_orders": {
        "order_id": "string", "order_date": "string", "region": "string", "category": "string", "quantity": "long",
        "unit_price": "string", "discount": "double",
    },
    "retail_txn": {
        "order_date": "string", "region": "string", "category": "string", "payment_method": "string", "customer_gender": "string",
        "quantity": "long", "unit_price": "double", "customer_age": "double", "amount": "double",
    },
    "telco_customers": {
        "customer_id": "string", "gender": "string", "senior_citizen": "long", "tenure_months": "long", "internet_service": "string",
        "contract": "string", "payment_method": "string", "monthly_charges": "string", "total_charges": "string", "churn": "string",
    },
}
REPORTS = {
    "log_report": logs.log_report,
    "event_type_stats": events.event_type_stats,
    "sales_report": report.sales_report,
    "outlier_filtered_sales": retail.outlier_filtered_sales,
    "churn_charges_t_test": churn.churn_charges_t_test,
    "contract_churn_chi_square": churn.contract_churn_chi_square,
}


def tables_from_exports(spark: SparkSession, exports: Mapping[str, str], tables_dir: str) -> str:
    """Reads headed CSV exports (paths by table name) and stores them as typed tables.

    Every job of this library can then run on ``tables_dir``, which is also returned.
    """
    for name, path in exports.items():
        read_typed_csv(spark, path, EXPORTS[name]).write.parquet(f"{tables_dir}/{name}.parquet")
    return tables_dir


def headline_figures(results: Mapping[str, DataFrame]) -> DataFrame:
    """(report, item, value) of the main figures of each report."""
    of_kind = {
        f"{kind}_{column}": F.max(F.when(F.col("event_type") == kind, F.col(column))).cast("double")
        for kind in events.REPORTED_TYPES for column in ("cnt", "avg")
    }
    figures = {
        "event_type_stats": results["event_type_stats"].agg(*(
            (F.coalesce(c, F.lit(0.0)) if item.endswith("cnt") else c).alias(item) for item, c in of_kind.items()
        )),
        "outlier_filtered_sales": results["outlier_filtered_sales"].agg(
            F.coalesce(F.sum("sales_count"), F.lit(0)).cast("double").alias("sales_count"), F.sum("total_sales").alias("total_sales")
        ),
        "churn_charges_t_test": results["churn_charges_t_test"].select("t_stat"),
        "contract_churn_chi_square": results["contract_churn_chi_square"].select("chi2"),
    }
    log, sales = results["log_report"], results["sales_report"]
    found = log.where(F.col("section").isin("total", "error_rate_5xx")).select(F.lit("log_report").alias("report"), F.col("section").alias("item"), "value")
    found = found.union(sales.where("kind = 'kpi'").select(F.lit("sales_report"), "name", F.col("value").cast("double")))
    for name, row in figures.items():
        items = F.array(*(F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in row.columns))
        found = found.union(row.select(F.lit(name), F.inline(items)))
    return found


def run_reports(spark: SparkSession, exports: Mapping[str, str], published: Published) -> DataFrame:
    """Runs every report on CSV exports and publishes all results together.

    A report that fails by its own rules fails the run, and what was published before stays.
    Returns the main figures, read from the published place.
    """
    version = published.latest()
    tables = tables_from_exports(spark, exports, f"{run_dir(spark, 'report_run')}/tables")
    results = {name: checkpointed(job(spark, tables)) for name, job in REPORTS.items()}
    published.publish({**results, "figures": headline_figures(results)}, replacing=version)
    return published.read("figures")

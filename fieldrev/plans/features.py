"""Model inputs: fact splits, ledger encodings, feature scores and exports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.functions import month_label, quarter_label
from fieldrev.operators.aggregates import ranked
from fieldrev.operators.allocation import FACT_COLUMNS, FACT_KEYS
from fieldrev.operators.cleaning import fill_categories
from fieldrev.operators.encoding import label_encode
from fieldrev.operators.information import mutual_information, quantile_bins
from fieldrev.operators.splits import date_split, ordered_split, random_split
from fieldrev.plans.reports import ledger_service_revenue
from fieldrev.plans.tickets import ticket_fact_monthly
from fieldrev.sources import write_table

# Per-geounit forecasts: geounits and date ranges.
SEGMENT_GEOUNITS = ["APG", "QTG", "ECP", "NAO"]
SEGMENT_TRAIN = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))
SEGMENT_TEST = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))
SEGMENT_CATEGORIES = ["country", "billing_account", "rig_name", "well_type"]

# Global model: date ranges, candidate features and target.
GLOBAL_TRAIN = (dt.date(2022, 10, 1), dt.date(2023, 12, 31))
GLOBAL_TEST = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))
GLOBAL_CATEGORIES = [
    "geounit", "country", "job_group", "job_type", "billing_account", "rig_name",
    "rig_type", "rig_environment", "well_type", "well_environment",
]
GLOBAL_NUMERIC = ["unique_well_count", "operating_days", "operating_cellmonth"]
GLOBAL_TARGET = "tickets_revenue"

LEDGER_TEXT_COLUMNS = [
    "geounit", "sub_business_line", "account_category", "gl_account", "country",
    "customer_account", "profit_center", "ticket_number",
]
# Stand-in for a missing ledger text value before encoding or scoring.
LEDGER_FILL = "Unknown"


def segment_rows(fact: DataFrame, geounits=SEGMENT_GEOUNITS) -> DataFrame:
    rows = fact.where(F.col("geounit").isin(geounits))
    rows = fill_categories(rows, SEGMENT_CATEGORIES)
    rows = date_split(rows, "fiscal_month", [("train", *SEGMENT_TRAIN), ("test", *SEGMENT_TEST)])
    return rows.withColumn("quarter", quarter_label("fiscal_month")).select(*FACT_COLUMNS, "split", "quarter")


def segment_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of four geounits, 2023 to mid-2024, labelled train or test."""
    return segment_rows(ticket_fact_monthly(spark, data_dir))


def global_rows(fact: DataFrame) -> DataFrame:
    rows = date_split(fact, "fiscal_month", [("train", *GLOBAL_TRAIN), ("test", *GLOBAL_TEST)])
    return rows.select(
        *FACT_KEYS, *GLOBAL_NUMERIC, GLOBAL_TARGET, "split",
        month_label("fiscal_month").alias("month"), quarter_label("fiscal_month").alias("quarter"),
    )


def global_model_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows split into the global model's training and test months."""
    return global_rows(ticket_fact_monthly(spark, data_dir))


def validation_split(global_split: DataFrame, fraction: float = 0.8) -> DataFrame:
    train = global_split.where(F.col("split") == "train").select(*FACT_KEYS)
    return ordered_split(train, "fiscal_month", FACT_KEYS, fraction)


def validation_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest 80 % of global training rows fit, the latest 20 % validate."""
    return validation_split(global_model_split(spark, data_dir))


def ledger_random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the service ledger lines."""
    return random_split(ledger_service_revenue(spark, data_dir).select("posting_id"), "posting_id", 0.2, seed)


def encoded_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = ledger_service_revenue(spark, data_dir)
    return label_encode(lines, LEDGER_TEXT_COLUMNS, LEDGER_FILL).select(
        "posting_id", "month_date", *LEDGER_TEXT_COLUMNS, "revenue"
    )


def ledger_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service ledger lines with every text column replaced by its rank code."""
    return encoded_ledger(spark, data_dir)


def ledger_scores(lines: DataFrame, k: int = 4, bins: int = 10) -> DataFrame:
    """Mutual information of each ledger text column with binned revenue.

    Scores depend only on which rows share a value, so the null-filled text
    columns are scored directly; the rank codes would give the same scores
    and need a dictionary build first.
    """
    filled = fill_categories(lines, LEDGER_TEXT_COLUMNS, LEDGER_FILL)
    binned = quantile_bins(filled.where(F.col("revenue").isNotNull()), "revenue", bins)
    mi = mutual_information(binned, LEDGER_TEXT_COLUMNS, "revenue_bin")
    out = ranked(mi, [F.desc("mutual_information"), F.asc("feature")])
    return out.select("feature", "mutual_information", "rank", (F.col("rank") <= k).alias("selected"))


def ledger_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of each encoded ledger column with binned revenue; top four selected."""
    return ledger_scores(ledger_service_revenue(spark, data_dir))


def ledger_features(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    lines = ledger_service_revenue(spark, data_dir)
    chosen = [r["feature"] for r in ledger_scores(lines, k).where("selected").orderBy("rank").collect()]
    # Each column's codes come from its own dictionary, so encoding only the
    # chosen columns gives the same codes as encoding all of them.
    return label_encode(lines, chosen, LEDGER_FILL).select("posting_id", *chosen, "revenue")


def ledger_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service ledger's four most informative encoded columns beside revenue."""
    return ledger_features(spark, data_dir)


def run_ledger_export(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the ledger feature export, replacing any earlier output."""
    return write_table(ledger_features(spark, data_dir), os.path.join(out_dir, "ledger_features"))

"""Reporting jobs that run on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martforge.analytics import customers, products, sales
from martforge.sources.readers import read_source, read_sources
from martforge.warehouse.models import dim_products

REPORT_START_DATE = date(2022, 1, 1)
REPORT_END_DATE = date(2024, 12, 31)
SCORING_DATE = date(2025, 1, 1)


def region_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by year, region and customer segment, with subtotals and a grand total."""
    return sales.region_segment_sales(*_read_customers_and_orders(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by region with prior-month, prior-year and year-to-date figures."""
    return sales.monthly_sales_trend(*_read_customers_and_orders(spark, data_dir))


def top_customers_by_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the top customers by sales for each region and month."""
    return sales.top_customers_by_month(
        *_read_customers_and_orders(spark, data_dir), top
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORT_START_DATE,
    last: date = REPORT_END_DATE,
) -> DataFrame:
    """Report monthly retention and sales for customer cohorts defined by first-order month."""
    return customers.cohort_retention(
        read_source(spark, data_dir, "src_orders"), first, last
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which each customer moved to another value segment."""
    return customers.segment_transitions(read_source(spark, data_dir, "src_orders"))


def cancelled_value_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how customer segments would change if lifetime value excluded cancelled orders."""
    return customers.cancelled_value_impact(
        *_read_customers_and_orders(spark, data_dir)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, day: date = SCORING_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quintile scores for customers with orders."""
    return customers.rfm_scores(read_source(spark, data_dir, "src_orders"), day)


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORT_START_DATE,
    last: date = REPORT_END_DATE,
) -> DataFrame:
    """Estimate trailing 30-day and 365-day active customer counts for each date."""
    return customers.active_customers(
        read_source(spark, data_dir, "src_orders"), first, last
    )


def price_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's product mix by price tier, with price range and median."""
    catalogue = read_sources(
        spark, data_dir, "src_products", "product_category_mapping"
    )
    return products.price_tier_mix(dim_products(*catalogue))


def _read_customers_and_orders(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_sources(spark, data_dir, "src_customers", "src_orders")

"""Analytics jobs that build reports from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans.analytics import (
    customers,
    deliveries,
    products,
    revenue,
    root_causes,
)
from comptoir.plans.cleaning.orders import get_valid_orders
from comptoir.sources.tables import Tables


def basket_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by average basket value."""
    tables = Tables(spark, data_dir)
    return customers.basket_by_segment(tables["dwh_facts"], tables["dwh_customers"])


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter customer transitions between the Gold, Silver and Bronze segments."""
    tables = Tables(spark, data_dir)
    return customers.segment_migration(tables["dwh_facts"], tables["dwh_customers"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by acquisition channel and month of first purchase."""
    tables = Tables(spark, data_dir)
    return customers.cohort_retention(tables["dwh_facts"], tables["dwh_customers"])


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and returned revenue per product category."""
    tables = Tables(spark, data_dir)
    return products.return_rates(tables["dwh_facts"], tables["dwh_products"])


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and quarter, with their share of the category."""
    tables = Tables(spark, data_dir)
    return products.best_sellers(tables["dwh_facts"], tables["dwh_products"])


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by delivered revenue and assign ABC classes by cumulative share."""
    tables = Tables(spark, data_dir)
    return products.abc_classes(tables["dwh_facts"], tables["dwh_products"])


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category revenue year over year, using each product's category as of the sale date."""
    tables = Tables(spark, data_dir)
    return products.category_year_over_year(tables["dwh_facts"], tables["dwh_products"])


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much past revenue would move between categories if product history were overwritten."""
    tables = Tables(spark, data_dir)
    return products.category_restatement(tables["dwh_facts"], tables["dwh_products"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are delivered together, with their frequency and lift."""
    tables = Tables(spark, data_dir)
    return products.bought_together(tables["dwh_facts"], tables["dwh_products"])


def city_profile_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered revenue by city, customer profile and product category."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_by_city_slice(
        tables["dwh_facts"],
        tables["dwh_products"],
        tables["dwh_customers"],
        tables.stored_regions(),
    )


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of all six measures over year, region and category."""
    tables = Tables(spark, data_dir)
    return revenue.measure_cube(
        tables["dwh_facts"], tables["dwh_products"], tables.stored_regions()
    )


def status_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales and amounts by the terminal and positive flags of the order status."""
    return revenue.status_flag_totals(Tables(spark, data_dir)["dwh_facts"])


def holiday_weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered sales per day across holidays, weekends and working days."""
    return revenue.day_type_effect(Tables(spark, data_dir)["dwh_facts"])


def ramadan_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered revenue per day during and outside Ramadan, by year and category."""
    tables = Tables(spark, data_dir)
    return revenue.ramadan_effect(tables["dwh_facts"], tables["dwh_products"])


def regional_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivered revenue per region, with 28-day rolling and year-to-date totals."""
    tables = Tables(spark, data_dir)
    return revenue.regional_trend(tables["dwh_facts"], tables.stored_regions())


def revenue_change_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city, profile and category slices that best explain the latest year-over-year revenue change."""
    tables = Tables(spark, data_dir)
    periods = root_causes.last_two_years(tables["dwh_facts"])
    return root_causes.revenue_root_causes(
        tables["dwh_facts"],
        tables["dwh_products"],
        tables["dwh_customers"],
        tables.stored_regions(),
        periods,
    )


def payment_method_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, cancellations and returns by payment method."""
    return revenue.payment_outcomes(
        get_valid_orders(Tables(spark, data_dir)["src_orders"])
    )


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery time percentiles and the late delivery rate by zone and vehicle type."""
    tables = Tables(spark, data_dir)
    return deliveries.delay_percentiles(
        tables["dwh_facts"], tables["dwh_drivers"], tables.stored_regions()
    )


def deliveries_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in transit to each city at the end of each day, and how many are overdue."""
    tables = Tables(spark, data_dir)
    return deliveries.orders_in_transit(tables["dwh_facts"], tables.stored_regions())


def driver_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery driver's mean delivery time, adjusted for the cities served."""
    tables = Tables(spark, data_dir)
    return deliveries.driver_effects(tables["dwh_facts"], tables["dwh_drivers"])

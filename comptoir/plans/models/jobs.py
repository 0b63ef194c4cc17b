"""Model jobs for the tables in a data directory. Each returns predictions alongside the actual values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators.frames import stored_bytes
from comptoir.plans.models import (
    catalogue,
    customers,
    demand,
    recommendations,
    sale_risks,
)
from comptoir.session import small_tasks
from comptoir.sources.tables import Tables
from comptoir.storage.scratch import materialize

# Models are trained on sales before this date and evaluated on sales on or after it.
HOLD_OUT_FROM = date(2023, 1, 1)

# Products created on or after this date are treated as new.
NEW_PRODUCTS_FROM = date(2024, 1, 1)


def late_delivery_model(
    spark: SparkSession, data_dir: str, score_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict, at order time, the probability that delivery takes more than three days."""
    tables = Tables(spark, data_dir)
    return sale_risks.predict_late_deliveries(
        tables["dwh_facts"], tables["dwh_products"], tables.stored_regions(), score_from
    )


def return_risk_model(
    spark: SparkSession, data_dir: str, score_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the probability that a shipped sale is returned."""
    tables = Tables(spark, data_dir)
    return sale_risks.predict_returns(
        tables["dwh_facts"], tables["dwh_products"], tables["dwh_customers"], score_from
    )


def customer_churn_model(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the probability that a recently active customer makes no purchase in the next six months."""
    tables = Tables(spark, data_dir)
    return customers.predict_churn(tables["dwh_facts"], tables["dwh_customers"], as_of)


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue, instead of using fixed thresholds."""
    tables = Tables(spark, data_dir)
    return customers.cluster_customers(
        customers.build_rfm_features(tables["dwh_facts"], tables["dwh_customers"])
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = HOLD_OUT_FROM.year
) -> DataFrame:
    """Forecast a year of daily delivered sales per category, accounting for trend, weekdays, holidays and Ramadan."""
    tables = Tables(spark, data_dir)
    return demand.forecast_year(
        demand.compute_daily_demand(tables["dwh_facts"], tables["dwh_products"]), year
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = HOLD_OUT_FROM
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    tables = Tables(spark, data_dir)
    facts = tables["dwh_facts"]
    products = tables["dwh_products"]
    with small_tasks(
        spark, stored_bytes(facts) // recommendations.SALES_BYTES_PER_TASK
    ):
        purchases = recommendations.get_purchases_before(
            facts, tables["dwh_customers"], products, as_of
        )
        return materialize(recommendations.recommend(purchases, products))


def product_category_model(
    spark: SparkSession, data_dir: str, new_from: date = NEW_PRODUCTS_FROM
) -> DataFrame:
    """Predict the category of new and uncategorised products from their name, brand and supplier."""
    return catalogue.predict_categories(
        Tables(spark, data_dir)["src_products"], new_from
    )


def product_price_model(
    spark: SparkSession, data_dir: str, new_from: date = NEW_PRODUCTS_FROM
) -> DataFrame:
    """Estimate list prices for new and unpriced products, improving on the sub-category median baseline."""
    return catalogue.estimate_prices(Tables(spark, data_dir)["src_products"], new_from)

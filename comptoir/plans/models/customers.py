"""Customer churn prediction and RFM segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.numbers import total
from comptoir.plans.models.learning import fit_logistic_regression
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.sales import (
    filter_delivered,
    filter_delivered_with_amount,
    get_customer_natural_keys,
    deduplicate_sales,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize

# A customer has churned after this many months without a purchase.
CHURN_MONTHS = 6

_TRAINING_PERIODS = 3


def predict_churn(
    facts: DataFrame, customers: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the churn label and predicted probability at `as_of` for customers active in the preceding year.

    The model is trained on earlier cutoff dates whose labels were already known by `as_of`.
    """
    sales = join_calendar(filter_delivered(facts), "date", rules=rules)
    purchase_days = (
        sales.select("id_client", "date")
        .distinct()
        .join(get_customer_natural_keys(customers), "id_client")
    )
    cutoff_dates = [
        F.add_months(F.lit(as_of), -CHURN_MONTHS * offset)
        for offset in range(_TRAINING_PERIODS + 1)
    ]
    sale_date, cutoff = F.col("date"), F.col("asked")

    def compute_log_frequency(months: int) -> Column:
        return F.log1p(
            F.count_if(
                (sale_date < cutoff) & (sale_date >= F.add_months(cutoff, -months))
            )
        )

    features = {
        "recency": F.log1p(
            F.datediff(cutoff, F.max(F.when(sale_date < cutoff, sale_date)))
        ),
        "tenure": F.log1p(
            F.datediff(cutoff, F.min(F.when(sale_date < cutoff, sale_date)))
        ),
        "last_quarter": compute_log_frequency(3),
        "last_year": compute_log_frequency(12),
        "last_two_years": compute_log_frequency(24),
    }
    has_churned = (
        F.count_if(
            (sale_date >= cutoff) & (sale_date < F.add_months(cutoff, CHURN_MONTHS))
        )
        == 0
    )
    samples = materialize(
        purchase_days.withColumn("asked", F.explode(F.array(*cutoff_dates)))
        .groupBy("id_client_nk", "asked")
        .agg(
            has_churned.alias("est_parti"),
            *[feature.alias(name) for name, feature in features.items()]
        )
        .filter("last_year > 0")
    )
    probability = fit_logistic_regression(
        samples.filter(cutoff < F.lit(as_of)), list(features), "est_parti"
    )
    return samples.filter(cutoff == F.lit(as_of)).select(
        "id_client_nk", "est_parti", probability.alias("proba")
    )


def build_rfm_features(
    facts: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer from delivered sales.

    Recency is the number of days between the customer's latest sale and the latest sale of any customer.
    """
    sales = deduplicate_sales(
        filter_delivered_with_amount(facts), "id_date", "id_client", "montant_ttc"
    )
    customer_stats = materialize(
        join_calendar(sales, "date", rules=rules)
        .groupBy("id_client")
        .agg(
            F.max("date").alias("date"),
            F.count("*").alias("nb"),
            F.sum("montant_ttc").alias("ca"),
        )
        .join(get_customer_natural_keys(customers), "id_client")
        .groupBy("id_client_nk")
        .agg(
            F.max("date").alias("date"),
            F.sum("nb").alias("frequence"),
            total("ca").alias("montant"),
        )
    )
    latest_date = F.lit(customer_stats.agg(F.max("date")).first()[0]).cast("date")
    return customer_stats.select(
        "id_client_nk",
        F.datediff(latest_date, "date").alias("recence"),
        "frequence",
        "montant",
    )


def cluster_customers(
    rfm: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a cluster ID `groupe` to the output of `build_rfm_features`, using k-means on standardized log features.

    Clusters are numbered in ascending order of revenue.
    """
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recence", "frequence", "montant")
    ]
    stats = rfm.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("groupe", F.lit(0))
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    feature_vectors = rfm.select(array_to_vector(F.array(*scaled)).alias("features"))
    centroids = (
        KMeans(k=num_clusters, seed=seed, tol=0.01)
        .fit(feature_vectors)
        .clusterCenters()
    )
    distances = F.array(
        *[
            sum(
                (feature - float(coordinate)) ** 2
                for feature, coordinate in zip(scaled, centroid)
            )
            for centroid in sorted(centroids, key=lambda centroid: centroid[-1])
        ]
    )
    nearest_cluster = F.expr("int(array_position(distances, array_min(distances))) - 1")
    return rfm.withColumn("distances", distances).select(
        *rfm.columns, nearest_cluster.alias("groupe")
    )

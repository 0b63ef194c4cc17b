"""Cardinality estimates and heavy hitters for the raw order feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import month_key
from comptoir.plans.sketches.sales import SKETCH_PRECISION
from comptoir.sources.schemas import ORDER_FIELDS

_NUM_HASH_BUCKETS = 8_192


def estimate_monthly_cardinalities(raw_orders: DataFrame) -> DataFrame:
    """Return the non-empty value count and approximate distinct count per event month and order column."""
    non_empty_values = {field: F.nullif(field, F.lit("")) for field in ORDER_FIELDS}
    metrics = [
        F.struct(
            F.lit(field).alias("colonne"),
            F.count(value).alias("nb_valeurs"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_PRECISION)).alias(
                "nb_distincts_estime"
            ),
        )
        for field, value in non_empty_values.items()
    ]
    monthly_metrics = raw_orders.groupBy(month_key("emis_le").alias("mois")).agg(
        F.array(*metrics).alias("figures")
    )
    return monthly_metrics.select("mois", F.inline_outer("figures"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: float = 1
) -> DataFrame:
    """Return each string column's values found in at least `min_percent` of rows, with counts. Null counts as ''.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket always meets
    the threshold, so the second pass only counts values in those few buckets. There are no false
    negatives, the counts are exact, and values in other buckets are never shuffled.
    """
    unpivoted = df.unpivot([], list(columns), "colonne", "valeur").fillna(
        "", ["valeur"]
    )
    hashed = unpivoted.withColumn(
        "counter", F.pmod(F.xxhash64("valeur"), F.lit(_NUM_HASH_BUCKETS))
    )
    meets_threshold = (
        F.col("count") * 100 >= df.agg(F.count("*") * min_percent).scalar()
    )
    # At most 100 / min_percent buckets per column can meet the threshold.
    heavy_buckets = hashed.groupBy("colonne", "counter").count().filter(meets_threshold)
    candidates = hashed.join(F.broadcast(heavy_buckets), ["colonne", "counter"], "semi")
    return (
        candidates.groupBy("colonne", "valeur")
        .count()
        .filter(meets_threshold)
        .withColumnRenamed("count", "nb_estime")
    )

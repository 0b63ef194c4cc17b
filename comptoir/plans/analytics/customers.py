"""Customer purchase analytics. Sales are pre-aggregated by customer key to avoid skew from the guest account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.codes import segment
from comptoir.functions.numbers import safe_divide, total
from comptoir.operators.dedup import keep_first
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.sales import (
    select_customer_attributes,
    filter_delivered,
    filter_delivered_with_amount,
    get_customer_natural_keys,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize

NEW_CUSTOMER = "Nouveau"


def basket_by_segment(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate delivered sales by stored customer segment and rank segments by average basket value."""
    sales = filter_delivered_with_amount(facts)
    sales_by_version = sales.groupBy("id_client").agg(
        F.count("*").alias("nb"), F.sum("montant_ttc").alias("ca")
    )
    segments = (
        sales_by_version.join(
            select_customer_attributes(customers, "id_client_nk", "segment_client"),
            "id_client",
        )
        .groupBy("segment_client")
        .agg(
            F.sum("nb").alias("nb_ventes"),
            F.count_distinct("id_client_nk").alias("nb_clients"),
            total("ca").alias("ca_ttc"),
            safe_divide(F.sum("ca"), F.sum("nb")).alias("panier_moyen"),
        )
    )
    return segments.withColumn(
        "rang", F.rank().over(Window.orderBy(F.desc("panier_moyen")))
    )


def segment_migration(
    facts: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count customers by quarter-over-quarter segment transition, including unchanged segments.

    A quarter's segment is based on revenue in that quarter and the previous three. Customers are counted
    once per calendar quarter from their first sale onwards, with `Nouveau` as their initial prior segment.
    """
    quarterly_revenue = (
        join_calendar(
            filter_delivered_with_amount(facts), "annee", "trimestre", rules=rules
        )
        .groupBy("id_client", F.expr("annee * 4 + trimestre - 1").alias("quarter"))
        .agg(F.sum("montant_ttc").alias("ca"))
        .join(get_customer_natural_keys(customers), "id_client")
        .groupBy("id_client_nk", "quarter")
        .agg(F.expr("bigint(sum(ca) * 100)").alias("cents"))
    )
    histories = materialize(
        quarterly_revenue.groupBy("id_client_nk").agg(
            F.min("quarter").alias("first_quarter"),
            F.max("quarter").alias("last_quarter"),
            F.map_from_entries(F.collect_list(F.struct("quarter", "cents"))).alias(
                "revenue"
            ),
        )
    )

    def compute_segment(quarters_ago: int) -> Column:
        revenue_terms = [
            f"coalesce(try_element_at(revenue, quarter - {quarters_ago + lag}), 0)"
            for lag in range(4)
        ]
        return segment(F.expr(" + ".join(revenue_terms)) / 100, rules)

    return (
        histories.withColumn(
            "last_quarter", histories.agg(F.max("last_quarter")).scalar()
        )
        .withColumn("quarter", F.explode(F.sequence("first_quarter", "last_quarter")))
        .groupBy(
            F.expr("int(quarter div 4)").alias("annee"),
            F.expr("pmod(quarter, 4) + 1").alias("trimestre"),
            F.when(F.expr("quarter = first_quarter"), NEW_CUSTOMER)
            .otherwise(compute_segment(1))
            .alias("segment_avant"),
            compute_segment(0).alias("segment_apres"),
        )
        .agg(F.count("*").alias("nb_clients"))
    )


def cohort_retention(
    facts: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly customer retention by acquisition channel and month of first purchase."""
    sales = join_calendar(filter_delivered(facts), "annee", "mois", rules=rules)
    active_months = sales.select(
        "id_client", F.expr("annee * 12 + mois - 1").alias("month")
    ).distinct()
    # Each customer's collected set is bounded by the number of months in the calendar.
    histories = (
        active_months.join(get_customer_natural_keys(customers), "id_client")
        .groupBy("id_client_nk")
        .agg(
            F.min("month").alias("first_month"), F.collect_set("month").alias("months")
        )
    )
    channels = keep_first(customers, ["id_client_nk"], ["id_client_sk"]).select(
        "id_client_nk", "canal_acquisition"
    )
    active_counts = (
        histories.join(channels, "id_client_nk")
        .withColumn("month", F.explode("months"))
        .groupBy(
            "canal_acquisition",
            F.expr("int(first_month div 12) * 100 + pmod(first_month, 12) + 1").alias(
                "cohorte"
            ),
            F.expr("month - first_month").alias("mois_ecoules"),
        )
        .agg(F.count("*").alias("nb_actifs"))
    )
    cohort_size = F.first("nb_actifs").over(
        Window.partitionBy("canal_acquisition", "cohorte").orderBy("mois_ecoules")
    )
    return active_counts.withColumn("taille_cohorte", cohort_size).withColumn(
        "taux", F.col("nb_actifs") / F.col("taille_cohorte")
    )

"""Late delivery and return risk models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import Status, has_status
from comptoir.operators.lookup import Lookup, enrich
from comptoir.plans.models.learning import fit_logistic_regression, with_target_encoding
from comptoir.plans.star.calendar import day_code, join_calendar
from comptoir.plans.star.sales import (
    is_late,
    get_customer_natural_keys,
    deduplicate_sales,
    select_product_attributes,
    filter_shipped,
    filter_shipped_with_delivery_time,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize


def predict_late_deliveries(
    facts: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    score_from: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the late-delivery label and predicted probability for deliveries ordered on or after `score_from`.

    Trains on earlier deliveries, using features known at order time: driver, destination, product category
    and calendar attributes.
    """
    labelled = filter_shipped_with_delivery_time(facts).withColumn(
        "en_retard", is_late(rules)
    )
    sales = enrich(
        deduplicate_sales(
            labelled, "id_date", "id_produit", "id_region", "id_livreur", "en_retard"
        ),
        Lookup(select_product_attributes(products, "categorie"), "id_produit"),
        Lookup(regions.select("id_region", "zone_geo"), "id_region"),
        costly=True,
    )
    flag_cols = ["periode_ramadan", "est_ferie_maroc"]
    samples = join_calendar(sales, "libelle_jour", *flag_cols, rules=rules)
    categorical_cols = [
        "id_livreur",
        "id_region",
        "zone_geo",
        "categorie",
        "libelle_jour",
    ]
    return _fit_and_score(samples, "en_retard", categorical_cols, flag_cols, score_from)


def predict_returns(
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    score_from: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the return probability of shipped sales dated on or after `score_from`, alongside the actual label.

    Trains on earlier sales, using the amount, the discount and return rates by customer, product and category.
    """
    labelled = filter_shipped(facts).withColumns(
        {
            "est_retour": has_status(Status.RETURNED),
            "log_montant": F.log1p(F.greatest("montant_ttc", F.lit(0))),
            "remise": F.coalesce("remise_pct", F.lit(0)),
        }
    )
    sales = enrich(
        deduplicate_sales(
            labelled,
            "id_date",
            "id_produit",
            "id_client",
            "log_montant",
            "remise",
            "est_retour",
        ),
        Lookup(
            select_product_attributes(products, "id_produit_nk", "categorie"),
            "id_produit",
        ),
        Lookup(get_customer_natural_keys(customers), "id_client"),
        costly=True,
    )
    categorical_cols = ["id_client_nk", "id_produit_nk", "categorie"]
    return _fit_and_score(
        join_calendar(sales, rules=rules),
        "est_retour",
        categorical_cols,
        ["log_montant", "remise"],
        score_from,
    )


def _fit_and_score(
    df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    score_from: date,
) -> DataFrame:
    is_training = F.col("id_date") < day_code(score_from)
    samples = materialize(
        df.select("id_vente", "id_date", label_col, *categorical_cols, *numeric_cols)
    )
    # Line items in the same shipment share a label, so assign folds by date to prevent leakage.
    encoded = materialize(
        with_target_encoding(
            samples, categorical_cols, label_col, is_training, fold_by="id_date"
        ).drop(*categorical_cols)
    )
    probability = fit_logistic_regression(
        encoded.filter(is_training),
        [*[f"{key}_rate" for key in categorical_cols], *numeric_cols],
        label_col,
    )
    return encoded.filter(~is_training).select(
        "id_vente", label_col, probability.alias("proba")
    )

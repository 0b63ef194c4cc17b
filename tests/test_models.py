"""Test the models for holdout accuracy, data leakage and behaviour with insufficient training data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comptoir.plain_sql import build_statement
from comptoir.plans.models import (
    catalogue,
    customers,
    demand,
    jobs,
    recommendations,
    sale_risks,
)
from comptoir.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def query_sales(folder: str, query: str) -> list[tuple]:
    """Run a query against `sales`, the deduplicated, labelled sales facts with a date in the calendar."""
    with connect_duckdb(folder) as connection:
        connection.sql(build_statement("labelled_sales")).filter(
            "jour is not null"
        ).distinct().create("sales")
        return connection.sql(query).fetchall()


def columns(pdf: pd.DataFrame, *names: str) -> list[tuple]:
    return list(pdf[list(names)].itertuples(index=False, name=None))


def test_late_delivery_model_is_accurate_on_holdout(spark, data_dir):
    folder = data_dir("sf0.01")
    scored = jobs.late_delivery_model(spark, folder).toPandas()
    labels_sql = """select id_vente, delai_livraison_jours > 3 as late from sales
               where annee >= 2023 and id_statut in (1, 3) and late is not null"""
    assert_same_rows(
        columns(scored, "id_vente", "en_retard"), query_sales(folder, labels_sql)
    )
    assert scored.proba.between(0, 1).all()
    assert area_under_curve(scored.en_retard, scored.proba) >= 0.68
    assert scored.proba.mean() == pytest.approx(scored.en_retard.mean(), abs=0.06)


def test_return_risk_model_is_accurate_without_label_leakage(spark, data_dir):
    folder = data_dir("sf0.01")
    scored = jobs.return_risk_model(spark, folder).toPandas().sort_values("id_vente")
    labels_sql = "select id_vente, id_statut = 3 from sales where annee >= 2023 and id_statut in (1, 3)"
    assert_same_rows(
        columns(scored, "id_vente", "est_retour"), query_sales(folder, labels_sql)
    )
    assert area_under_curve(scored.est_retour, scored.proba) >= 0.65
    assert scored.proba.mean() == pytest.approx(scored.est_retour.mean(), abs=0.02)

    tables = Tables(spark, folder)
    flipped_facts = tables["dwh_facts"].withColumn(
        "id_statut", F.expr("if(id_date < 20230101, id_statut, 4 - id_statut)")
    )
    rescored = sale_risks.predict_returns(
        flipped_facts,
        tables["dwh_products"],
        tables["dwh_customers"],
        jobs.HOLD_OUT_FROM,
    )
    np.testing.assert_allclose(
        rescored.toPandas().sort_values("id_vente").proba, scored.proba, rtol=1e-6
    )


def test_late_delivery_probability_defaults_to_half_without_training_data(spark):
    sale = {
        "id_vente": 1,
        "id_date": 20230505,
        "id_statut": 1,
        "delai_livraison_jours": 9,
    }
    facts = create_dataframe(spark, "dwh_facts", [sale])
    regions = create_dataframe(spark, "id_region bigint, zone_geo string", [])
    scored = sale_risks.predict_late_deliveries(
        facts, create_dataframe(spark, "dwh_products", []), regions, date(2023, 1, 1)
    )
    assert collect_sorted_rows(scored) == [(1, True, 0.5)]


def test_churn_model_is_accurate_without_leaking_future_sales(spark, data_dir):
    folder = data_dir("sf0.01")
    scored = (
        jobs.customer_churn_model(spark, folder).toPandas().sort_values("id_client_nk")
    )
    labels_sql = """select id_client_nk, not bool_or(jour between '2023-07-01' and '2023-12-31') from sales
               where id_statut = 1 and id_client_nk <> 'UNKNOWN'
               group by 1 having bool_or(jour between '2022-07-01' and '2023-06-30')"""
    assert_same_rows(
        columns(scored, "id_client_nk", "est_parti"), query_sales(folder, labels_sql)
    )
    assert area_under_curve(scored.est_parti, scored.proba) >= 0.62

    tables = Tables(spark, folder)
    pre_cutoff_facts = tables["dwh_facts"].where("id_date < 20230701")
    rescored = customers.predict_churn(
        pre_cutoff_facts, tables["dwh_customers"], date(2023, 7, 1)
    )
    np.testing.assert_allclose(
        rescored.toPandas().sort_values("id_client_nk").proba, scored.proba, rtol=1e-6
    )


def test_behaviour_clusters_have_low_within_cluster_variance(spark, data_dir):
    folder = data_dir("sf0.01")
    clustered = jobs.customer_behaviour_clusters(spark, folder).toPandas()
    rfm_sql = """select id_client_nk, max(max(jour)) over () - max(jour), count(*), sum(montant_ttc) from sales
                  where id_statut = 1 and montant_ttc is not null and id_client_nk <> 'UNKNOWN' group by 1"""
    assert_same_rows(
        columns(clustered, "id_client_nk", "recence", "frequence", "montant"),
        query_sales(folder, rfm_sql),
    )
    features = np.log1p(
        clustered[["recence", "frequence", "montant"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(clustered.groupe).transform("mean")
    assert set(clustered.groupe) == {0, 1, 2, 3, 4}
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()


@pytest.mark.parametrize(
    ("amounts", "groups"), [([], []), ([5, 5], [0, 0]), ([-3, 0, 900], [0, 0, 1])]
)
def test_clustering_handles_fewer_distinct_profiles_than_clusters(
    spark, amounts, groups
):
    rows = [(f"C{i}", 0, 1, Decimal(amount)) for i, amount in enumerate(amounts)]
    profiles = create_dataframe(
        spark,
        "id_client_nk string, recence int, frequence bigint, montant decimal(28,2)",
        rows,
    )
    assert [
        row[-1] for row in collect_sorted_rows(customers.cluster_customers(profiles))
    ] == groups


def test_demand_forecast_beats_prior_year_mean_baseline(spark, data_dir):
    folder = data_dir("sf0.1")
    forecast = jobs.category_demand_forecast(spark, folder).toPandas()
    from_clause = "from sales where id_statut = 1 and categorie is not null"
    baseline = dict(
        query_sales(
            folder,
            f"select categorie, count(*) / 365 {from_clause} and annee = 2022 group by 1",
        )
    )
    actuals = query_sales(
        folder,
        f"select categorie, jour, count(*) {from_clause} and annee = 2023 group by all",
    )
    assert len(forecast) == 365 * len(baseline)
    assert_same_rows(
        columns(forecast[forecast.nb_reel > 0], "categorie", "jour", "nb_reel"), actuals
    )
    error = (forecast.nb_reel - forecast.nb_prevu).abs().sum()
    assert (
        error
        <= 0.92 * (forecast.nb_reel - forecast.categorie.map(baseline)).abs().sum()
    )


def test_demand_forecast_is_flat_with_one_day_of_history(spark):
    sales = [(1, 20221231, 1), (2, 20230101, 1), (3, 20230101, 1), (4, 20230101, 2)]
    facts = create_dataframe(
        spark, "id_vente bigint, id_date int, id_produit bigint", sales
    ).withColumn("id_statut", F.lit(1))
    products = create_dataframe(
        spark,
        "id_produit_sk bigint, categorie string",
        [(1, "Ancienne"), (2, "Nouvelle")],
    )
    forecast = demand.forecast_year(
        demand.compute_daily_demand(facts, products), 2023
    ).toPandas()
    assert set(forecast.categorie) == {"Ancienne"}
    assert len(forecast) == 365
    np.testing.assert_allclose(forecast.nb_prevu, 1, rtol=1e-3)


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    folder = data_dir("sf0.1")
    recommended = jobs.product_recommendations(spark, folder).toPandas()
    purchases_sql = """select distinct id_client_nk, id_produit_nk from sales
                where id_statut = 1 and id_client_nk <> 'UNKNOWN' and id_produit_nk is not null"""
    history, holdout = (
        set(query_sales(folder, f"{purchases_sql} and annee {year_filter}"))
        for year_filter in ("< 2023", ">= 2023")
    )
    buyer_counts = pd.Series([product for _, product in history]).value_counts()
    ranked_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    known_customers = {customer for customer, _ in history}
    baseline = set()
    for customer in known_customers:
        candidates = (
            (customer, product)
            for product in ranked_products
            if (customer, product) not in history
        )
        baseline.update(pair for pair, _ in zip(candidates, range(10)))

    recommended_pairs = set(columns(recommended, "id_client_nk", "id_produit_nk"))
    assert len(recommended_pairs) == len(recommended) == 10 * len(known_customers)
    assert not recommended_pairs & history
    assert len(recommended_pairs & holdout) > len(baseline & holdout)


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(3)
    subcategories = {
        f"P{i:02}": (None, "Toupies", "Maquettes")[i % 3] for i in range(30)
    }
    history = {
        (f"C{rng.integers(12)}", f"P{int(30 * rng.random() ** 2):02}")
        for _ in range(120)
    }
    sold_products = sorted({product for _, product in history})
    history |= {("owns nearly all", product) for product in sold_products[2:]}
    products = create_dataframe(
        spark,
        "id_produit_sk bigint, categorie string, id_produit_nk string, sous_categorie string",
        [(key, "Jouets", *pair) for key, pair in enumerate(subcategories.items())],
    )

    def score(customer: str, product: str) -> float:
        subcategory_buyers = [
            buyer
            for buyer, item in history
            if subcategories[item] == subcategories[product]
        ]
        affinity = subcategory_buyers.count(customer) / len(
            subcategory_buyers
        ) + recommendations.PRIOR_PURCHASES / len(history)
        return affinity * sum(item == product for _, item in history)

    expected = []
    for customer in {customer for customer, _ in history}:
        candidates = sorted(
            (-score(customer, product), product)
            for product in sold_products
            if (customer, product) not in history
        )
        expected += [
            (customer, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(candidates[:4], 1)
        ]
    purchases = create_dataframe(
        spark, "id_client_nk string, id_produit_nk string", history
    )
    assert_same_rows(
        collect_sorted_rows(recommendations.recommend(purchases, products, top=4)),
        expected,
    )


def test_category_model_is_accurate_on_new_products(spark, data_dir):
    predictions = jobs.product_category_model(spark, data_dir("sf0.01")).toPandas()
    labelled = predictions[predictions.categorie.fillna("") != ""]
    assert predictions.categorie_prevue.notna().all()
    assert len(labelled) < len(predictions)
    assert (labelled.categorie == labelled.categorie_prevue).mean() >= 0.7


def test_price_model_beats_median_baseline(spark, data_dir):
    folder = data_dir("sf0.01")
    predictions = jobs.product_price_model(spark, folder).toPandas()
    with connect_duckdb(folder) as connection:
        products = connection.sql(build_statement("standard_products")).df()
    training = products[
        (products.prix_catalogue > 0) & ~(products.date_creation >= "2024-01-01")
    ]
    assert set(predictions.num_ligne) == set(products.num_ligne) - set(
        training.num_ligne
    )
    assert (predictions.prix_estime > 0).all()
    holdout = predictions.dropna().merge(products, on="num_ligne")
    medians = training.groupby("sous_categorie").prix_catalogue.median()
    baseline = holdout.sous_categorie.map(medians).fillna(
        training.prix_catalogue.median()
    )
    error, baseline_error = (
        np.log(price / holdout.prix_reel).abs().mean()
        for price in (holdout.prix_estime, baseline)
    )
    assert error <= 0.9 * baseline_error


@pytest.mark.parametrize(
    ("known", "category", "price"), [(0, None, None), (1, "Jouets", 12.5)]
)
def test_catalogue_models_handle_zero_or_one_training_row(
    spark, known, category, price
):
    training_row = {
        "num_ligne": 1,
        "nom": "Toupie",
        "categorie": " jouets",
        "prix_catalogue": 12.5,
    }
    products = create_dataframe(
        spark,
        "src_products",
        [training_row] * known + [{"num_ligne": 2, "prix_catalogue": float("nan")}],
    )
    assert collect_sorted_rows(
        catalogue.predict_categories(products, date(2024, 1, 1))
    ) == [(2, None, category)]
    assert collect_sorted_rows(
        catalogue.estimate_prices(products, date(2024, 1, 1))
    ) == [(2, None, price)]

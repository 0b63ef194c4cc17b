"""Test approximate aggregates against exact results, and root cause analysis against injected anomalies."""

import itertools
import random
from datetime import date
from decimal import Decimal

import pytest

from comptoir.plain_sql import build_statement
from comptoir.plans.analytics import root_causes
from comptoir.plans.analytics.jobs import revenue_change_root_causes
from comptoir.plans.sketches import jobs
from comptoir.sources.schemas import ORDER_FIELDS
from tests.support import connect_duckdb, create_dataframe


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    """Yield a SQL runner for the test data, where `sales` holds delivered sales with a date in the calendar."""
    with connect_duckdb(folder) as connection:
        connection.sql(build_statement("labelled_sales")).filter(
            "id_statut = 1 and jour is not null"
        ).create("sales")
        yield lambda query: connection.sql(query).fetchall()


def assert_close_counts(approx_rows, exact_rows):
    """Assert that the rows match, allowing the last column to differ by 5% or by 2, whichever is larger."""
    estimates = {tuple(row)[:-1]: row[-1] for row in approx_rows}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact_rows}, rel=0.05, abs=2
    )


def test_approx_active_customers_within_tolerance(spark, folder, exact):
    expected = exact("""
        select ['mois_region', 'annee_region', 'annee', 'total'][1 + bit_count(grouping(annee, mois, region_admin))],
            annee, mois, region_admin, count(*), count(distinct id_client)
        from sales where id_client is not null and id_ville is not null
        group by rollup (annee, region_admin, mois)""")
    assert_close_counts(jobs.approx_active_customers(spark, folder).collect(), expected)


def test_approx_source_cardinality_within_tolerance(spark, folder, exact):
    query = """select strftime(emis_le, '%Y%m')::int, '{0}', count(nullif({0}, '')), count(distinct nullif({0}, ''))
               from src_orders group by 1"""
    expected = [row for field in ORDER_FIELDS for row in exact(query.format(field))]
    assert_close_counts(
        jobs.approx_source_cardinality(spark, folder).collect(), expected
    )


def test_approx_basket_quantiles_within_rank_tolerance(spark, folder, exact):
    groups = exact(
        """select annee, categorie, list(montant_ttc) from sales
                      where montant_ttc is not null and id_produit_sk is not null group by all"""
    )
    estimates = {
        row[:2]: row[2:]
        for row in jobs.approx_basket_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for year, category, amounts in groups:
        count, *quantiles = estimates[year, category]
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.002) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.002) * count
            )


def test_injected_root_causes_are_reported_once_each(spark):
    cells = []
    for city, segment, category in itertools.product(
        "ABCDEF", ["Gold", "Bronze", None], "xyz"
    ):
        before = 100_000
        after = (
            110_000
            * (4 if (city, segment) == ("B", None) else 1)
            // (2 if category == "z" else 1)
        )
        cells.append(
            (
                city,
                segment,
                category,
                Decimal(before),
                Decimal(after),
                100.0 * before,
                100.0 * after,
            )
        )
    schema = """ville string, segment string, categorie string, avant decimal(28,2), apres decimal(28,2),
                carres_avant double, carres_apres double"""
    report = root_causes.explain_change(
        create_dataframe(spark, schema, cells),
        ["ville", "segment", "categorie"],
        causes=5,
    )
    overall, *causes = report.collect()
    assert (overall.attributs, overall.part_variation) == ("", 1)
    assert [(*cause[1:5], cause.ecart > 0) for cause in causes] == [
        ("ville,segment", "B", None, None, True),
        ("categorie", None, None, "z", False),
    ]


def test_root_cause_summary_reports_latest_year_over_year_change(spark, folder, exact):
    overall = revenue_change_root_causes(spark, folder).filter("rang = 0").first()
    keys_not_null = "id_ville is not null and id_client_sk is not null and id_produit_sk is not null"
    revenue_by_year = dict(
        exact(
            f"select annee, sum(montant_ttc) from sales where {keys_not_null} group by 1"
        )
    )
    assert (overall.debut_avant, overall.fin_apres) == (
        date(2022, 1, 1),
        date(2023, 12, 31),
    )
    assert (overall.ca_avant, overall.ca_apres) == (
        revenue_by_year[2022],
        revenue_by_year[2023],
    )
    assert overall.ecart == revenue_by_year[2023] - revenue_by_year[2022]


def test_sales_split_randomly_between_periods_have_no_root_cause(spark):
    rng, cells = random.Random(3), []
    for city in range(60):
        for category in range(40):
            before = sum(rng.choices([0, 100], k=60))
            after = 6_000 - before
            cells.append(
                (
                    str(city),
                    str(category),
                    Decimal(before),
                    Decimal(after),
                    100.0 * before,
                    100.0 * after,
                )
            )
    schema = """ville string, categorie string, avant decimal(28,2), apres decimal(28,2),
                carres_avant double, carres_apres double"""
    assert (
        root_causes.explain_change(
            create_dataframe(spark, schema, cells), ["ville", "categorie"], causes=5
        ).count()
        == 1
    )

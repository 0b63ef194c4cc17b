"""Test the business rules on small inputs with hand-computed expected values. All personal data is synthetic."""

import itertools
from datetime import date
from decimal import Decimal

from comptoir import Rules
from comptoir.plans.cleaning import cities, customers, orders, products
from comptoir.plans.identity import duplicates
from tests.odd_rows import DEFAULT_ORDER
from tests.support import create_dataframe, collect_sorted_rows


def add_sequential_keys(key: str, rows: list[dict]) -> list[dict]:
    return [row | {key: row_number} for row_number, row in enumerate(rows, 1)]


def test_order_is_rejected_when_latest_record_is_invalid(spark):
    order_overrides = [
        {"id_commande": "A"},
        {"id_commande": "A", "quantite": "-1", "prix_unitaire": "0"},
        {"id_commande": "B"},
    ]
    raw_df = create_dataframe(
        spark,
        "src_orders",
        add_sequential_keys(
            "arrivee", [DEFAULT_ORDER | overrides for overrides in order_overrides]
        ),
    )
    assert collect_sorted_rows(
        orders.get_valid_orders(raw_df).select("id_commande")
    ) == [("B",)]
    rejected_df = orders.get_rejected_orders(raw_df).select(
        "arrivee", "regle", "valeur", "derniere_arrivee"
    )
    assert collect_sorted_rows(rejected_df) == [
        (1, "doublon", None, 2),
        (2, "quantite", "-1", 2),
    ]


def test_amounts_are_rounded_before_and_after_applying_configured_tax_rate(spark):
    raw_df = create_dataframe(
        spark,
        "src_orders",
        [DEFAULT_ORDER | {"arrivee": 1, "quantite": "0.5", "prix_unitaire": "0.09"}],
    )
    amounts_df = orders.get_valid_orders(
        raw_df, Rules(tax_rate=Decimal("0.10"))
    ).select("montant_ht", "montant_ttc")
    assert collect_sorted_rows(amounts_df) == [(Decimal("0.05"), Decimal("0.06"))]


def test_aliases_override_city_reference_and_only_orders_match_without_accents(spark):
    city_rows = [
        {"code_ville": "TEM", "nom_ville_standard": "Témara"},
        {"code_ville": "X", "nom_ville_standard": "Taza"},
    ]
    cities_df = create_dataframe(
        spark, "src_cities", add_sequential_keys("num_ligne", city_rows)
    )
    aliases_df = create_dataframe(
        spark, "city_aliases", [(1, "tem", "Taza", "clients")]
    )
    raw_df = create_dataframe(
        spark,
        "place int, ville string",
        enumerate([" TÉMARA\xa0", "temara", "Tem", None]),
    )

    def get_harmonised_names(scope):
        spellings = cities.build_city_spellings(cities_df, aliases_df, scope)
        return [
            name
            for _, name in collect_sorted_rows(
                cities.harmonise_city(raw_df, "ville", spellings)
            )
        ]

    assert get_harmonised_names(cities.ORDERS_SCOPE) == [
        "Témara",
        "Témara",
        "Témara",
        "Non renseignée",
    ]
    assert get_harmonised_names(cities.CUSTOMERS_SCOPE) == [
        "Témara",
        "Non renseignée",
        "Taza",
        "Non renseignée",
    ]


def test_customer_deduplication_prefers_unparseable_signup_date_and_groups_blank_emails(
    spark,
):
    accounts = [
        {"email": "a@shop.example", "date_inscription": "hier"},
        {"email": " A@SHOP.example", "date_inscription": "2025-01-01"},
        {"email": None, "date_inscription": "2024-01-01"},
        {"email": " ", "date_inscription": "2024-01-01"},
    ]
    cleaned_df = customers.clean_customers(
        create_dataframe(
            spark, "src_customers", add_sequential_keys("num_ligne", accounts)
        )
    )
    assert collect_sorted_rows(cleaned_df.select("num_ligne", "email")) == [
        (1, "a@shop.example"),
        (4, None),
    ]


def test_segments_use_twelve_month_lookback_from_latest_order_of_any_status(spark):
    sales = [
        ("other", date(2024, 2, 29), "annulé", 20_000),
        ("on the day", date(2023, 2, 28), "livré", 15_000),
        ("a day early", date(2023, 2, 27), "livré", 15_000),
    ]
    orders_df = create_dataframe(
        spark,
        "id_client string, date_commande date, statut string, montant_ttc int",
        sales,
    )
    assert collect_sorted_rows(
        customers.with_segments(orders_df.select("id_client"), orders_df)
    ) == [
        ("a day early", 0, "Bronze"),
        ("on the day", 15_000, "Gold"),
        ("other", 0, "Bronze"),
    ]


def test_missing_price_is_imputed_from_subcategory_then_category_median(spark):
    cases = [
        ("épicerie", "thés", 1.01, "1.01"),
        ("ÉPICERIE", "Thés ", 1.02, "1.02"),
        ("épicerie", "cafés", 0.0, "0"),
        ("cadeaux", "THÉS", None, "1.02"),
        ("épicerie", "miels", None, "1.01"),
        (None, None, 9.0, "9"),
        (None, None, None, None),
    ]
    rows = [
        dict(zip(("categorie", "sous_categorie", "prix_catalogue"), case))
        for case in cases
    ]
    cleaned_df = products.clean_products(
        create_dataframe(spark, "src_products", add_sequential_keys("num_ligne", rows))
    )
    prices = [
        price
        for _, price in collect_sorted_rows(
            cleaned_df.select("num_ligne", "prix_catalogue")
        )
    ]
    assert prices == [expected and Decimal(expected) for *_, expected in cases]


def test_fuzzy_name_matches_are_found_in_large_block(spark):
    unrelated_names = [
        chr(0x4E00 + offset) * 6
        for offset in range(2 * duplicates.MAX_SMALL_BLOCK_SIZE)
    ]
    similar_names = {1: "Benali", 2: " BENALI", 3: "Bénalli"}
    rows = [*similar_names.items(), *enumerate(unrelated_names, 10)]
    customers_df = create_dataframe(
        spark, "num_ligne bigint, nom string", rows
    ).selectExpr(
        "*",
        "'C' as id_client",
        "'Sara' as prenom",
        "date'1970-01-01' as date_naissance",
    )
    pairs_df = duplicates.find_fuzzy_name_matches(customers_df).select(
        "num_ligne_a", "num_ligne_b", "distance"
    )
    assert collect_sorted_rows(pairs_df) == [
        (*pair, distance)
        for pair, distance in zip(itertools.combinations(similar_names, 2), [0, 2, 2])
    ]

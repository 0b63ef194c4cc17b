"""Post-load integrity checks and source-to-fact reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import UNKNOWN_DRIVER, Status, has_status
from comptoir.functions.numbers import has_tax_mismatch, total
from comptoir.operators.dedup import find_duplicate_keys
from comptoir.operators.frames import aggregate_to_rows, union_all
from comptoir.operators.lookup import enrich, build_exists_lookup
from comptoir.plans.cleaning.customers import deduplicate_accounts
from comptoir.plans.cleaning.orders import clean_orders
from comptoir.plans.quality.constraints import Star, find_orphan_keys
from comptoir.plans.star import layout
from comptoir.plans.star.facts import outcome
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.shop import ShopSources

CHECKS = (
    "orphan_date",
    "orphan_product",
    "orphan_client",
    "orphan_region",
    "quantity",
    "amounts",
    "status",
    "duplicate_product",
    "duplicate_client",
    "tax",
)

# Maps each orphan check to the foreign key column it validates.
_ORPHAN_KEYS = {
    "orphan_date": "id_date",
    "orphan_product": "id_produit",
    "orphan_client": "id_client",
    "orphan_region": "id_region",
}


def _aggregate_checks(df: DataFrame, **counts: Column) -> DataFrame:
    records = [
        {"numero": CHECKS.index(name) + 1, "check_name": name, "nb_problemes": count}
        for name, count in counts.items()
    ]
    return aggregate_to_rows(df, records)


def build_integrity_report(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the failure count for each of the `CHECKS`. All counts are zero for a valid star schema.

    The checks cover orphan date, product, customer and region keys; invalid quantities,
    amounts, statuses and taxes; and products and customers with multiple active versions.
    """
    facts = star[layout.FACTS]
    required_tables = [layout.FOREIGN_KEYS[column] for column in _ORPHAN_KEYS.values()]
    orphan_counts = {
        name: F.expr(f"coalesce(sum(nb_lignes) filter (where colonne = '{column}'), 0)")
        for name, column in _ORPHAN_KEYS.items()
    }

    def find_active_duplicates(table: str, natural_key: str) -> DataFrame:
        return find_duplicate_keys(star[table].filter("est_actif"), [natural_key])

    return union_all(
        [
            _aggregate_checks(
                find_orphan_keys(
                    facts, {table: star[table] for table in required_tables}
                ),
                **orphan_counts,
            ),
            _aggregate_checks(
                facts,
                quantity=F.expr("count_if(quantite_vendue <= 0)"),
                amounts=F.expr("count_if(montant_ttc <= 0 or montant_ht <= 0)"),
                status=F.count_if(~has_status(*Status)),
                tax=F.count_if(
                    has_tax_mismatch(F.col("montant_ht"), F.col("montant_ttc"), rules)
                ),
            ),
            _aggregate_checks(
                find_active_duplicates(layout.PRODUCTS, "id_produit_nk"),
                duplicate_product=F.count("*"),
            ),
            _aggregate_checks(
                find_active_duplicates(layout.CUSTOMERS, "id_client_nk"),
                duplicate_client=F.count("*"),
            ),
        ]
    )


def reconcile_sources(sources: ShopSources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate cleaned orders and revenue by month and load outcome, counting orders mapped to default members."""
    orders = clean_orders(sources.orders, sources.cities, sources.aliases, rules)
    enriched_orders = enrich(
        orders.select(
            "date_commande",
            "id_produit",
            "id_client",
            "ville_livraison",
            "id_livreur",
            "montant_ttc",
        ),
        build_exists_lookup(
            sources.cities.selectExpr(
                "nom_ville_standard as ville_livraison"
            ).distinct(),
            "ville_connue",
        ),
        build_exists_lookup(
            sources.products.select("id_produit").distinct(), "produit_connu"
        ),
        build_exists_lookup(
            deduplicate_accounts(sources.customers).select("id_client").distinct(),
            "client_connu",
        ),
        costly=True,
    )
    return enriched_orders.groupBy(
        F.year("date_commande").alias("annee"),
        F.month("date_commande").alias("mois"),
        outcome(F.col("produit_connu"), rules).alias("resultat"),
    ).agg(
        F.count("*").alias("nb_commandes"),
        total("montant_ttc").alias("total_ttc"),
        F.count_if(F.isnull("client_connu")).alias("nb_client_inconnu"),
        F.count_if(F.isnull("ville_connue")).alias("nb_ville_inconnue"),
        F.count_if(F.col("id_livreur") == UNKNOWN_DRIVER).alias("nb_livreur_inconnu"),
    )

"""Star schema constraints. Parquet does not enforce constraints, so they are reported on or enforced at write time.

A `Star` maps warehouse table names to DataFrames. Reports cover only the tables in the mapping.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import SEGMENTS
from comptoir.functions.text import concat_true_condition_names
from comptoir.operators.dedup import find_duplicate_keys
from comptoir.operators.frames import aggregate_to_rows, union_all
from comptoir.operators.lookup import enrich, build_exists_lookup
from comptoir.parallel import run_in_parallel
from comptoir.plans.star import layout
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Release, Snapshot

Star = Mapping[str, DataFrame]

VALID_SALES = "ventes_validees"
QUARANTINED_SALES = "quarantaine_ventes"


class ConstraintError(ValueError):
    """Raised when a star schema violates its declared constraints."""


class Constraint(NamedTuple):
    """A SQL predicate on one column. As in SQL, a false result is a violation but a null result is not."""

    column: str
    kind: str
    holds: str


def _not_null(*columns: str) -> list[Constraint]:
    return [
        Constraint(column, "not_null", f"{column} is not null") for column in columns
    ]


def _check(column: str, condition: str) -> Constraint:
    return Constraint(column, "check", f"{column} {condition}")


def _max_lengths(**limits: int) -> list[Constraint]:
    return [
        Constraint(column, "length", f"length({column}) <= {limit}")
        for column, limit in limits.items()
    ]


VALUE_CONSTRAINTS = {
    layout.FACTS: [
        *_not_null(
            "id_date",
            "id_produit",
            "id_client",
            "id_region",
            "quantite_vendue",
            "montant_ht",
            "montant_ttc",
        ),
        _check("quantite_vendue", "> 0"),
    ],
    layout.PRODUCTS: [
        *_not_null(
            "id_produit_nk", "nom_produit", "date_debut", "date_fin", "est_actif"
        ),
        *_max_lengths(
            id_produit_nk=20, nom_produit=200, categorie=100, sous_categorie=100
        ),
        *_max_lengths(marque=100, fournisseur=100, origine_pays=50),
    ],
    layout.CUSTOMERS: [
        *_not_null("id_client_nk", "date_debut", "date_fin", "est_actif"),
        _check("segment_client", f"in {SEGMENTS}"),
        *_max_lengths(
            id_client_nk=20,
            nom_complet=200,
            tranche_age=10,
            sexe=1,
            ville=100,
            region_admin=100,
        ),
        *_max_lengths(segment_client=20, canal_acquisition=50),
    ],
    layout.DRIVERS: _max_lengths(
        id_livreur_nk=20, nom_livreur=100, type_transport=50, zone_couverture=100
    ),
    layout.REGIONS: [
        *_not_null("ville"),
        *_max_lengths(ville=100, province=100, region_admin=100, zone_geo=50, pays=50),
    ],
    layout.CALENDAR: [
        *_not_null("jour", "mois", "trimestre", "annee"),
        _check("jour", "between 1 and 31"),
        _check("mois", "between 1 and 12"),
        _check("trimestre", "between 1 and 4"),
        *_max_lengths(libelle_jour=20, libelle_mois=20),
    ],
    layout.STATUSES: [
        *_not_null(
            "code_statut", "libelle", "categorie", "est_terminal", "est_positif"
        ),
        *_max_lengths(code_statut=20, libelle=100, categorie=50),
    ],
}

# Columns with a unique constraint, excluding primary keys.
UNIQUE_COLUMNS = {layout.STATUSES: "code_statut"}


def count_all_violations(star: Star) -> DataFrame:
    """Return the violation count and table row count for every constraint on the seven star schema tables."""
    value_report = materialize(count_value_violations(star))
    key_report = count_uniqueness_violations(star).unionByName(
        count_foreign_key_violations(star[layout.FACTS], star)
    )
    key_violations = key_report.selectExpr(
        "table_name", "colonne", "contrainte", "nb_lignes as nb_violations"
    )
    return value_report.unionByName(
        key_violations.join(
            value_report.select("table_name", "nb_lignes").distinct(), "table_name"
        )
    )


def enforce_constraints(snapshot: Snapshot) -> None:
    """Raise ConstraintError if any constraint is violated. During a load, this prevents publishing the release."""
    report = count_all_violations(
        {name: snapshot.read(name) for name in layout.PRIMARY_KEYS}
    )
    if violations := sorted(report.filter("nb_violations > 0").collect()):
        raise ConstraintError(
            "; ".join(
                "{}.{} violates {} in {} of {} rows".format(*row) for row in violations
            )
        )


def count_value_violations(
    star: Star, lengths_of: Collection[str] | None = None
) -> DataFrame:
    """Count the rows that violate each of the `VALUE_CONSTRAINTS`, scanning each table once.

    If `lengths_of` is given, length constraints are checked only for those columns.
    """

    def build_table_report(table: str) -> DataFrame:
        records = [
            {
                "table_name": table,
                "colonne": constraint.column,
                "contrainte": constraint.kind,
                "nb_violations": F.expr(f"count_if(not ({constraint.holds}))"),
                "nb_lignes": F.count("*"),
            }
            for constraint in VALUE_CONSTRAINTS[table]
            if constraint.kind != "length"
            or lengths_of is None
            or constraint.column in lengths_of
        ]
        return aggregate_to_rows(star[table], records)

    return union_all(build_table_report(table) for table in star)


def find_orphan_keys(facts: DataFrame, dimensions: Star) -> DataFrame:
    """Find the fact table's foreign key values, including nulls, that have no matching dimension row.

    Returns `colonne`, `valeur` and `nb_lignes`. All keys are aggregated in a single scan before
    the join, so it processes one row per distinct value regardless of how many sales reference it.
    """
    foreign_keys = {
        column: table
        for column, table in layout.FOREIGN_KEYS.items()
        if table in dimensions
    }
    unpivoted = facts.unpivot([], list(foreign_keys), "colonne", "valeur")
    dimension_keys = union_all(
        dimensions[table].selectExpr(
            f"'{column}' as colonne", f"bigint({layout.PRIMARY_KEYS[table]}) as valeur"
        )
        for column, table in foreign_keys.items()
    )
    key_counts = unpivoted.groupBy("colonne", "valeur").agg(
        F.count("*").alias("nb_lignes")
    )
    return key_counts.join(dimension_keys, ["colonne", "valeur"], "anti")


def _build_key_report(
    violations: DataFrame, table: str, columns: list[str], kind: str
) -> DataFrame:
    records = [
        {
            "table_name": table,
            "colonne": column,
            "contrainte": kind,
            "nb_valeurs": F.expr(f"count_if(colonne = '{column}')"),
            "nb_lignes": F.expr(
                f"coalesce(sum(nb_lignes) filter (where colonne = '{column}'), 0)"
            ),
            "plus_petite": F.expr(
                f"min(try_cast(valeur as bigint)) filter (where colonne = '{column}')"
            ),
        }
        for column in columns
    ]
    return aggregate_to_rows(violations.filter("valeur is not null"), records)


def count_uniqueness_violations(star: Star) -> DataFrame:
    """Count the duplicate values in each primary key and unique column."""

    def build_column_report(table: str, column: str, kind: str) -> DataFrame:
        duplicates = find_duplicate_keys(star[table], [column]).toDF(
            "valeur", "nb_lignes"
        )
        return _build_key_report(
            duplicates.withColumn("colonne", F.lit(column)), table, [column], kind
        )

    keys_by_kind = {"primary_key": layout.PRIMARY_KEYS, "unique": UNIQUE_COLUMNS}
    return union_all(
        build_column_report(table, column, kind)
        for kind, keys in keys_by_kind.items()
        for table, column in keys.items()
        if table in star
    )


def count_foreign_key_violations(facts: DataFrame, dimensions: Star) -> DataFrame:
    """Count the non-null orphan values in each foreign key of the fact table."""
    columns = [
        column for column, table in layout.FOREIGN_KEYS.items() if table in dimensions
    ]
    return _build_key_report(
        find_orphan_keys(facts, dimensions), layout.FACTS, columns, "foreign_key"
    )


def with_violations(facts: DataFrame, dimensions: Star) -> DataFrame:
    """Deduplicate identical sales, adding `nb_copies` (row count) and `fautes` (columns that violate a constraint)."""
    sales = facts.groupBy(*facts.columns).agg(F.count("*").alias("nb_copies"))
    violations: dict[str, list[str]] = {column: [] for column in facts.columns}
    for constraint in VALUE_CONSTRAINTS[layout.FACTS]:
        violations[constraint.column].append(f"not ({constraint.holds})")
    lookups = []
    for column, table in layout.FOREIGN_KEYS.items():
        dimension_keys = dimensions[table].select(
            F.col(layout.PRIMARY_KEYS[table]).alias(column)
        )
        lookups.append(build_exists_lookup(dimension_keys, f"{column}_connu"))
        violations[column].append(f"({column} is not null and {column}_connu is null)")
    invalid_columns = concat_true_condition_names(
        {
            column: F.expr(" or ".join(exprs))
            for column, exprs in violations.items()
            if exprs
        }
    )
    return enrich(sales, *lookups, costly=True).select(
        *sales.columns, invalid_columns.alias("fautes")
    )


def publish_validated(release: Release, facts: DataFrame, dimensions: Star) -> None:
    """Write valid sales to `VALID_SALES`, and invalid sales with their violations to `QUARANTINED_SALES`."""
    checked_sales = materialize(with_violations(facts, dimensions))
    run_in_parallel(
        release.spark,
        lambda: release.replace(
            VALID_SALES, checked_sales.filter("fautes = ''").drop("fautes")
        ),
        lambda: release.replace(
            QUARANTINED_SALES, checked_sales.filter("fautes != ''")
        ),
    )

"""Data quality jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans.cleaning.jobs import city_harmonisation
from comptoir.plans.cleaning.orders import get_valid_orders
from comptoir.plans.loading.full_load import clean_sources, load_dimensions, load_facts
from comptoir.plans.quality import anomalies, constraints, integrity, profiling
from comptoir.plans.star import layout
from comptoir.plans.star.calendar import dim_calendar
from comptoir.plans.star.dimensions import dim_status
from comptoir.sources.shop import ShopSources
from comptoir.sources.tables import Tables
from comptoir.storage.warehouse import Warehouse


def _read_stored_tables(tables: Tables, *names: str) -> dict[str, DataFrame]:
    """Return the requested tables of the stored star schema, keyed by warehouse table name."""
    builders = {
        layout.CALENDAR: lambda: dim_calendar(tables.spark),
        layout.STATUSES: lambda: dim_status(tables.spark),
        layout.REGIONS: tables.stored_regions,
    }
    return {
        name: (
            builders[name]()
            if name in builders
            else tables[layout.STORED_TABLE_NAMES[name]]
        )
        for name in names
    }


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten integrity checks on the stored star schema."""
    names = (
        layout.FACTS,
        layout.CALENDAR,
        layout.PRODUCTS,
        layout.CUSTOMERS,
        layout.REGIONS,
    )
    return integrity.build_integrity_report(
        _read_stored_tables(Tables(spark, data_dir), *names)
    )


def _build_star_tables(tables: Tables) -> dict[str, DataFrame]:
    """Load the current sources into a temporary warehouse and return the seven star schema tables."""
    cleaned = clean_sources(ShopSources.from_tables(tables.spark, tables.folder))
    with Warehouse.temporary(tables.spark).release() as release:
        load_dimensions(cleaned, release)
        load_facts(cleaned, release)
    return {name: release.read(name) for name in layout.PRIMARY_KEYS}


def post_load_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten integrity checks on a dry-run load of the current sources."""
    return integrity.build_integrity_report(_build_star_tables(Tables(spark, data_dir)))


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every declared constraint in the seven tables of a newly built star schema."""
    return constraints.count_all_violations(_build_star_tables(Tables(spark, data_dir)))


def constraint_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and check violations in the stored star schema, plus length violations for names and genders."""
    star = _read_stored_tables(Tables(spark, data_dir), *layout.STORED_TABLE_NAMES)
    report = constraints.count_value_violations(
        star, lengths_of=("nom_produit", "nom_complet", "sexe", "nom_livreur")
    )
    return report.replace(layout.STORED_TABLE_NAMES, subset="table_name")


def constraint_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the primary keys and the six foreign keys in the stored star schema."""
    tables = Tables(spark, data_dir)
    pk_report = constraints.count_uniqueness_violations(
        _read_stored_tables(tables, *layout.STORED_TABLE_NAMES)
    )
    fk_report = constraints.count_foreign_key_violations(
        tables["dwh_facts"], _read_stored_tables(tables, *layout.DIMENSIONS)
    )
    return pk_report.unionByName(fk_report).replace(
        layout.STORED_TABLE_NAMES, subset="table_name"
    )


def fact_validated_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the stored sales that meet all constraints, quarantine the rest, and return each sale's destination."""
    tables = Tables(spark, data_dir)
    with (warehouse or Warehouse.temporary(spark)).release() as release:
        constraints.publish_validated(
            release,
            tables["dwh_facts"],
            _read_stored_tables(tables, *layout.DIMENSIONS),
        )
    valid = release.read(constraints.VALID_SALES)
    quarantined = release.read(constraints.QUARANTINED_SALES)
    return valid.selectExpr(
        "id_vente", "'publie' as destination", "'' as fautes", "nb_copies"
    ).unionByName(
        quarantined.selectExpr(
            "id_vente", "'quarantaine' as destination", "fautes", "nb_copies"
        )
    )


def source_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaned orders and revenue by month and load outcome, counting orders mapped to default members."""
    return integrity.reconcile_sources(ShopSources.from_tables(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct counts and lengths for every string column in the raw sources."""
    tables = Tables(spark, data_dir)
    return profiling.profile_text_columns(
        {name: tables[name] for name in ("src_orders", "src_customers", "src_products")}
    )


def order_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure order feed lateness in hours, to help decide when daily metrics can be considered final."""
    return profiling.measure_feed_lateness(Tables(spark, data_dir)["src_orders"])


def order_resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes between order resubmissions, and orders dropped because their latest version is invalid."""
    return anomalies.find_resubmission_changes(Tables(spark, data_dir)["src_orders"])


def unmapped_city_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest official city name for each unmapped spelling, as a candidate for the alias table."""
    return anomalies.suggest_city_matches(
        city_harmonisation(spark, data_dir), Tables(spark, data_dir)["src_cities"]
    )


def inactive_products_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive products that still have orders."""
    tables = Tables(spark, data_dir)
    return anomalies.find_inactive_products_with_orders(
        tables["src_products"], get_valid_orders(tables["src_orders"])
    )


def order_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices that pass cleaning but are outliers for their product, suggesting data entry errors."""
    return anomalies.find_price_outliers(
        get_valid_orders(Tables(spark, data_dir)["src_orders"])
    )

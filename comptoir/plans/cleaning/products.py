"""Product cleaning rules. No rows are dropped because historical sales still reference inactive products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import parse_date
from comptoir.functions.numbers import PRICE_TYPE
from comptoir.functions.text import parse_flag, strip, title_case
from comptoir.operators.dedup import keep_last
from comptoir.operators.quantiles import with_group_medians

# Median columns used to impute missing prices, in priority order, mapped to their grouping column.
PRICE_MEDIANS = {
    "mediane_sous_categorie": "sous_categorie",
    "mediane_categorie": "categorie",
}


def standardize_categories(products: DataFrame) -> DataFrame:
    """Strip and title-case the category and the sub-category."""
    return products.withColumns(
        {name: title_case(strip(name)) for name in ("categorie", "sous_categorie")}
    )


def standard_products(raw: DataFrame) -> DataFrame:
    """Standardise categories and parse the price, creation date and active flag. Missing prices stay null."""
    return standardize_categories(raw).withColumns(
        {
            "prix_catalogue": F.col("prix_catalogue").try_cast(PRICE_TYPE),
            "date_creation": parse_date("date_creation"),
            "actif": parse_flag("actif"),
        }
    )


def get_latest_products(raw: DataFrame) -> DataFrame:
    """Keep the last listed row for each non-null product id and apply `standard_products`."""
    return standard_products(
        keep_last(raw.filter("id_produit is not null"), ["id_produit"], ["num_ligne"])
    )


def with_price_medians(raw: DataFrame) -> DataFrame:
    """Apply `standard_products` and add the `PRICE_MEDIANS` columns, computed from non-null prices."""
    return with_group_medians(standard_products(raw), "prix_catalogue", PRICE_MEDIANS)


def impute_missing_prices(with_medians: DataFrame) -> DataFrame:
    """Fill each missing price with the first non-null median in `PRICE_MEDIANS`."""
    price = F.coalesce("prix_catalogue", *PRICE_MEDIANS).cast(PRICE_TYPE)
    return with_medians.withColumn("prix_catalogue", price).drop(*PRICE_MEDIANS)


def clean_products(raw: DataFrame) -> DataFrame:
    """Standardise products and impute missing prices with the sub-category median, or else the category median."""
    return impute_missing_prices(with_price_medians(raw))

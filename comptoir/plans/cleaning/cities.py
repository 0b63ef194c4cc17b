"""Map free-text city names to their standard names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import UNKNOWN_CITY
from comptoir.functions.text import normalise_text, strip, remove_accents
from comptoir.operators.dedup import keep_last
from comptoir.operators.frames import union_all
from comptoir.operators.lookup import lookup

# The two scopes (`portee`) of the city alias table.
ORDERS_SCOPE = "commandes"
CUSTOMERS_SCOPE = "clients"


def city_lookup_key(text: Column | str) -> Column:
    """Normalise a raw city name into a lookup key, mapping null to ''."""
    return F.coalesce(normalise_text(text), F.lit(""))


def build_city_spellings(
    cities: DataFrame, aliases: DataFrame, scope: str
) -> DataFrame:
    """Build a scope's lookup table, with one row per known spelling (`saisie`) and its standard name (`ville`).

    A city matches on its name or code and, for orders, on its unaccented name. On conflict,
    aliases take precedence over the official list, then later rows over earlier ones.
    """
    name = normalise_text("nom_ville_standard")
    variants = [
        name,
        normalise_text("code_ville"),
        *([remove_accents(name)] if scope == ORDERS_SCOPE else []),
    ]
    official_spellings = cities.select(
        F.explode(F.array(*variants)).alias("saisie"),
        strip("nom_ville_standard").alias("ville"),
        F.lit(False).alias("is_nickname"),
        "num_ligne",
    )
    alias_spellings = aliases.filter(F.col("portee") == scope).selectExpr(
        "alias_ville as saisie", "ville", "true as is_nickname", "num_ligne"
    )
    deduplicated = keep_last(
        official_spellings.unionByName(alias_spellings),
        ["saisie"],
        ["is_nickname", "num_ligne"],
    )
    return deduplicated.select("saisie", "ville")


def harmonise_city(df: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """Replace the typed city in `column` by its standard name, or by `Non renseignée`."""
    joined = lookup(
        df.withColumn(column, city_lookup_key(column)),
        spellings.toDF(column, "_standard"),
        column,
    )
    return joined.withColumn(column, F.coalesce("_standard", F.lit(UNKNOWN_CITY))).drop(
        "_standard"
    )


def count_city_spellings(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    cities: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Count the rows for each city spelling in orders and customers, with the standard name it maps to."""

    def count_for_scope(scope: str, df: DataFrame, column: str) -> DataFrame:
        counts = df.groupBy(city_lookup_key(column).alias("saisie")).agg(
            F.count("*").alias("nb_lignes")
        )
        return counts.join(
            build_city_spellings(cities, aliases, scope), "saisie", "left"
        ).select(
            F.lit(scope).alias("portee"),
            "saisie",
            F.coalesce("ville", F.lit(UNKNOWN_CITY)).alias("ville"),
            "nb_lignes",
        )

    return union_all(
        [
            count_for_scope(ORDERS_SCOPE, raw_orders, "ville_livraison"),
            count_for_scope(CUSTOMERS_SCOPE, raw_customers, "ville"),
        ]
    )

"""Order cleaning rules.

Orders are deduplicated to their latest record, which is dropped unless its date parses and its quantity
and price are positive (a zero price marks a test order). There is no fallback to an earlier record.
Valid orders get a standardised city and status, a default driver if missing, and computed amounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import UNKNOWN_DRIVER, standard_status
from comptoir.functions.dates import MIXED_FORMATS, parse_date
from comptoir.functions.numbers import AMOUNT_TYPE, is_positive, parse_number, add_tax
from comptoir.functions.text import is_blank
from comptoir.operators.dedup import keep_first, keep_last, find_duplicate_keys
from comptoir.operators.frames import estimate_size_bytes, with_columns_no_pushdown
from comptoir.operators.lookup import lookup
from comptoir.operators.sieve import split_duplicate_candidates
from comptoir.plans.cleaning.cities import (
    ORDERS_SCOPE,
    build_city_spellings,
    harmonise_city,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.schemas import ORDER_FIELDS
from comptoir.storage.scratch import materialize

CLEAN_FIELDS = (*ORDER_FIELDS, "montant_ht", "montant_ttc")

# Validation rules that reject an order, in evaluation order, mapped to the column each one checks.
RULE_COLUMNS = {
    "date": "date_commande",
    "quantite": "quantite",
    "prix": "prix_unitaire",
}

# Spark's minimum file split size. An input with fewer bytes per core needs a shuffle to use all cores.
LEAST_BYTES_PER_CORE = 4 * 2**20


def select_raw_fields(
    raw: DataFrame, sequence_cols: Sequence[str] = ("arrivee",)
) -> DataFrame:
    """Select `sequence_cols` and the raw order fields, filling null fields with ''."""
    return raw.selectExpr(
        *sequence_cols, *[f"coalesce({field}, '') as {field}" for field in ORDER_FIELDS]
    )


def last_copies(
    raw: DataFrame, sequence_cols: Sequence[str] = ("arrivee",)
) -> DataFrame:
    """Keep the latest record per order by `sequence_cols`. For large inputs, only duplicate candidates are shuffled."""
    orders = select_raw_fields(raw, sequence_cols)
    if (
        estimate_size_bytes(raw)
        < LEAST_BYTES_PER_CORE * raw.sparkSession.sparkContext.defaultParallelism
    ):
        return keep_last(orders, ["id_commande"], sequence_cols)
    duplicate_candidates, unique_orders = split_duplicate_candidates(
        orders, "id_commande"
    )
    return unique_orders.unionByName(
        keep_last(duplicate_candidates, ["id_commande"], sequence_cols)
    )


def split_duplicate_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into the first record received for each order and its later duplicates."""
    duplicate_candidates, unique_orders = split_duplicate_candidates(
        select_raw_fields(raw), "id_commande"
    )
    duplicate_candidates = materialize(duplicate_candidates)
    first_records = materialize(
        keep_first(duplicate_candidates, ["id_commande"], ["arrivee"])
    )
    return unique_orders.unionByName(first_records), duplicate_candidates.join(
        first_records, "arrivee", "anti"
    )


def _first_failed_rule(day: Column, quantity: Column, price: Column) -> Column:
    return (
        F.when(day.isNull(), "date")
        .when(~is_positive(quantity), "quantite")
        .when(~is_positive(price), "prix")
    )


def first_failed_rule_from_raw() -> Column:
    """Return the first rule in `RULE_COLUMNS` that a raw order row fails, or null if all pass."""
    return _first_failed_rule(
        parse_date("date_commande", MIXED_FORMATS),
        parse_number("quantite"),
        parse_number("prix_unitaire"),
    )


def _parse_order_date(text: str) -> Column:
    """Apply `parse_date` while keeping the generated code of a large projection JIT-compilable.

    The JVM does not JIT-compile methods over 8,000 bytes, which the combined order rules would exceed. Using
    the expression twice triggers subexpression elimination: Spark evaluates it once, in a separate method.
    """
    parsed_date = parse_date(text, MIXED_FORMATS)
    return F.least(parsed_date, parsed_date)


def standardise_and_validate_orders(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse and standardise the order fields without dropping rows. The city is left unchanged.

    Adds the amounts, `regle` (the first failed rule, or null), and
    three blank-field flags that the audit counts.
    """
    flagged = orders.withColumns(
        {
            "sans_date_commande": is_blank("date_commande"),
            "sans_date_livraison": is_blank("date_livraison"),
            "sans_livreur": is_blank("id_livreur"),
            "date_commande": _parse_order_date("date_commande"),
        }
    )
    parsed = with_columns_no_pushdown(
        flagged,
        {
            "date_commande": F.col("date_commande"),
            "quantite": parse_number("quantite"),
            "prix_unitaire": parse_number("prix_unitaire"),
        },
    )
    pre_tax_amount = (F.col("quantite") * F.col("prix_unitaire")).cast(AMOUNT_TYPE)
    return parsed.withColumns(
        {
            "date_livraison": _parse_order_date("date_livraison"),
            "statut": standard_status("statut"),
            "id_livreur": F.when(F.col("id_livreur") == "", UNKNOWN_DRIVER).otherwise(
                F.col("id_livreur")
            ),
            "montant_ht": pre_tax_amount,
            "montant_ttc": add_tax(pre_tax_amount, rules).cast(AMOUNT_TYPE),
            "regle": _first_failed_rule(
                F.col("date_commande"), F.col("quantite"), F.col("prix_unitaire")
            ),
        }
    )


def standardize_delivery_city(
    orders: DataFrame, cities: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Replace the raw delivery city with its standard name."""
    return harmonise_city(
        orders, "ville_livraison", build_city_spellings(cities, aliases, ORDERS_SCOPE)
    )


def filter_valid_orders(
    validated: DataFrame,
    sequence_cols: Sequence[str] = ("arrivee",),
    fields: Sequence[str] = CLEAN_FIELDS,
) -> DataFrame:
    """Keep the orders that passed every validation rule."""
    return validated.filter("regle is null").select(*sequence_cols, *fields)


def get_valid_orders(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean orders like `clean_orders` but skip city standardisation, for callers that do not use the city."""
    return filter_valid_orders(standardise_and_validate_orders(last_copies(raw), rules))


def clean_orders(
    raw: DataFrame, cities: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one parsed, standardised row per order that passes all rules."""
    return standardize_delivery_city(get_valid_orders(raw, rules), cities, aliases)


def get_rejected_orders(raw: DataFrame) -> DataFrame:
    """Return every raw row that cleaning removes, with all its columns.

    Adds `regle` (the first failed rule, or `doublon` if a later record exists), `valeur` (the
    invalid value) and `derniere_arrivee` (the arrival sequence number of the order's latest record).
    """
    orders = raw.fillna("", ["id_commande"])
    last_arrival = F.max("arrivee").alias("derniere_arrivee")
    # Duplicates are rare, but Spark only knows this result is small once it is materialized.
    duplicate_keys = materialize(
        find_duplicate_keys(orders, ["id_commande"], last_arrival).drop("nb_copies")
    )
    failed_rule = F.when(
        F.col("arrivee") < F.col("derniere_arrivee"), "doublon"
    ).otherwise(first_failed_rule_from_raw())
    rejected = with_columns_no_pushdown(
        lookup(orders, duplicate_keys, "id_commande"), {"regle": failed_rule}
    ).filter("regle is not null")
    invalid_values = [
        F.when(F.col("regle") == rule_name, F.coalesce(column, F.lit("")))
        for rule_name, column in RULE_COLUMNS.items()
    ]
    return rejected.withColumns(
        {
            "valeur": F.coalesce(*invalid_values),
            "derniere_arrivee": F.coalesce("derniere_arrivee", "arrivee"),
        }
    )


def parsed_dates(raw: DataFrame) -> DataFrame:
    """Parse the order and delivery dates of each raw row and count those that are non-blank but unparseable."""
    fields = ("date_commande", "date_livraison")
    parsed = raw.select(
        "arrivee",
        *[parse_date(field, MIXED_FORMATS).alias(field) for field in fields],
        *[F.col(field).alias(f"texte_{field}") for field in fields],
    )
    order_date_invalid, delivery_date_invalid = (
        (F.isnull(field) & ~is_blank(f"texte_{field}")).cast("int") for field in fields
    )
    return parsed.select(
        "arrivee",
        *fields,
        (order_date_invalid + delivery_date_invalid).alias("nb_invalides"),
    )

"""Rule-based detection of duplicate accounts by e-mail, shared contact details or fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import valid_email, valid_phone
from comptoir.functions.numbers import total_or_zero
from comptoir.functions.text import normalise_text
from comptoir.operators.components import connected_components_by_key
from comptoir.operators.dedup import find_duplicate_keys
from comptoir.operators.lookup import Lookup, enrich, lookup
from comptoir.operators.similarity import near_matches
from comptoir.plans.cleaning.customers import prepare_accounts, deduplicate_accounts
from comptoir.session import get_shuffle_partitions
from comptoir.storage.scratch import materialize

# Blocks (same birth date and first name) of up to this many rows are compared pairwise; larger ones use signatures.
MAX_SMALL_BLOCK_SIZE = 64


def build_id_crosswalk(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each account dropped by e-mail deduplication to its survivor, with totals of its orphaned cleaned orders."""
    deduplicated = deduplicate_accounts(raw_customers)
    survivors = deduplicated.selectExpr(
        "cle_email", "num_ligne as ligne_retenue", "id_client as id_client_retenu"
    )
    order_totals = orders.groupBy("id_client").agg(
        F.count("*").alias("nb"), F.sum("montant_ttc").alias("ttc")
    )
    surviving_ids = (
        deduplicated.select("id_client").distinct().withColumn("retenu", F.lit(True))
    )
    orphaned_totals = order_totals.join(surviving_ids, "id_client", "left").filter(
        "retenu is null"
    )
    removed_accounts = enrich(
        prepare_accounts(raw_customers).select("num_ligne", "id_client", "cle_email"),
        Lookup(
            survivors,
            "cle_email",
            "inner",
            F.col("num_ligne") != F.col("ligne_retenue"),
        ),
        Lookup(orphaned_totals, "id_client", no_larger_than=order_totals),
    )
    return removed_accounts.select(
        "num_ligne",
        "id_client",
        "id_client_retenu",
        (F.col("cle_email") == "").alias("sans_email"),
        F.coalesce("nb", F.lit(0)).alias("nb_commandes"),
        total_or_zero("ttc").alias("total_ttc"),
    )


def with_connected_component(df: DataFrame, keys_column: str) -> DataFrame:
    """Add the component id `groupe`: the minimum `num_ligne` among rows linked by shared items of the array `keys_column`."""
    node_keys = df.select(
        F.col("num_ligne").alias("node"), F.explode(keys_column).alias("key")
    ).filter("key is not null")
    components = connected_components_by_key(materialize(node_keys)).toDF(
        "num_ligne", "groupe"
    )
    return (
        df.join(components, "num_ligne", "left")
        .withColumn("groupe", F.coalesce("groupe", "num_ligne"))
        .drop(keys_column)
    )


def cluster_by_contact(raw_customers: DataFrame) -> DataFrame:
    """Cluster accounts by shared e-mails and phone numbers, and return each account with its cluster id and size."""
    contacts = F.array(
        valid_email(normalise_text("email")), valid_phone("telephone")
    ).alias("contacts")
    clustered = with_connected_component(
        raw_customers.select("num_ligne", "id_client", contacts), "contacts"
    )
    size_lookup = Lookup(
        find_duplicate_keys(clustered, ["groupe"]),
        "groupe",
        no_larger_than=raw_customers,
    )
    return enrich(clustered, size_lookup).select(
        *clustered.columns, F.coalesce("nb_copies", F.lit(1)).alias("taille")
    )


def find_fuzzy_name_matches(customers: DataFrame) -> DataFrame:
    """Return pairs of cleaned customers with the same birth date and first name, and last names within edit distance 2.

    Distinct names are matched first and only then expanded to their rows, so the
    cost of a frequent name is bounded by the number of pairs it produces.
    """
    blocking_keys = ["date_naissance", "prenom"]
    normalized = customers.withColumns(
        {"prenom": normalise_text("prenom"), "nom": normalise_text("nom")}
    )
    matchable = normalized.filter(
        "date_naissance is not null and prenom != '' and nom != ''"
    )
    candidates = materialize(
        matchable.select("num_ligne", "id_client", "nom", *blocking_keys)
    )
    names = lookup(
        candidates.select("nom", *blocking_keys).distinct(),
        find_duplicate_keys(candidates, blocking_keys),
        blocking_keys,
        "inner",
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("num_ligne", "id_client", "nom")}
        )

    is_small_block = F.col("nb_copies") <= MAX_SMALL_BLOCK_SIZE
    name_pairs = near_matches(
        add_suffix(names, "a"),
        add_suffix(names, "b"),
        "nom_a",
        "nom_b",
        [*blocking_keys, "nb_copies"],
        is_small_block,
    )
    left_matches = lookup(
        add_suffix(candidates, "a"),
        materialize(name_pairs),
        [*blocking_keys, "nom_a"],
        "inner",
    )
    repartitioned = left_matches.repartition(
        get_shuffle_partitions(candidates.sparkSession), "num_ligne_a"
    )
    right_lookup = Lookup(
        add_suffix(candidates, "b"),
        [*blocking_keys, "nom_b"],
        "inner",
        F.col("num_ligne_a") < F.col("num_ligne_b"),
    )
    return enrich(repartitioned, right_lookup).select(
        "num_ligne_a", "num_ligne_b", "id_client_a", "id_client_b", "distance"
    )

"""Streaming queries on the order feed: current order state, live revenue and data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.functions.codes import DELIVERED, UNKNOWN, standard_status
from comptoir.functions.dates import MIXED_FORMATS, parse_date
from comptoir.functions.numbers import is_positive, parse_number, total
from comptoir.functions.text import is_blank
from comptoir.operators.lookup import lookup
from comptoir.plans.cleaning.products import get_latest_products
from comptoir.plans.loading.order_state import OrderState
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Release
from comptoir.streaming.sink import WarehouseSink

LIVE_ORDERS = OrderState("commandes_en_direct", ["arrivee"])
DAILY_REVENUE = "ca_quotidien"
HOURLY_QUALITY = "qualite_horaire"

_REVENUE_ORDER_STATE = OrderState("commandes_du_ca_quotidien", ["arrivee"])


def start_orders_stream(
    feed: DataFrame,
    cities_df: DataFrame,
    aliases_df: DataFrame,
    sink: WarehouseSink,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert a stream of raw order rows into `LIVE_ORDERS`."""

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        LIVE_ORDERS.apply(release, batch_df, cities_df, aliases_df, rules)

    return sink.start("orders", feed, process_batch)


def start_revenue_stream(
    feed: DataFrame,
    raw_products_df: DataFrame,
    cities_df: DataFrame,
    aliases_df: DataFrame,
    sink: WarehouseSink,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally update `DAILY_REVENUE` (delivered orders by day, city and category) from raw order rows.

    A newer version of an order adds its own amount and retracts the stored version's, so totals are
    never fully recomputed. This requires product categories to stay the same for the stream's lifetime.
    """
    categories_df = get_latest_products(raw_products_df).select(
        "id_produit", "categorie"
    )
    order_columns = (
        "arrivee",
        "date_commande",
        "ville_livraison",
        "id_produit",
        "statut",
        "montant_ttc",
        "regle",
    )

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        previous_snapshot = sink.warehouse.snapshot()
        stored_df = _REVENUE_ORDER_STATE.apply(
            release, batch_df, cities_df, aliases_df, rules
        )
        incoming_df = stored_df.select("id_commande", "nb_copies", *order_columns)
        existing_df = _REVENUE_ORDER_STATE.stored_copies(previous_snapshot, incoming_df)
        new_df = incoming_df.select(
            "id_commande", F.struct(*order_columns, F.lit(1).alias("sign")).alias("new")
        )
        old_df = existing_df.select(
            "id_commande",
            F.struct(*order_columns, F.lit(-1).alias("sign")).alias("old"),
        )
        changes_df = (
            new_df.join(old_df, "id_commande", "left")
            .filter("old is null or new.arrivee > old.arrivee")
            .select(F.inline(F.array("new", "old")))
            .filter(F.isnull("regle") & (F.col("statut") == DELIVERED))
        )
        deltas_df = lookup(
            changes_df, categories_df, "id_produit", "inner", costly=True
        ).selectExpr(
            "date_commande as jour",
            "ville_livraison as ville",
            "categorie",
            "sign as nb_commandes",
            "sign * montant_ttc as ca_ttc",
        )
        _add_to_revenue(release, materialize(_aggregate_daily_totals(deltas_df)))

    return sink.start("revenue", feed, process_batch)


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("jour", "ville", "categorie").agg(
        F.sum("nb_commandes").alias("nb_commandes"), total("ca_ttc").alias("ca_ttc")
    )


def _add_to_revenue(release: Release, deltas_df: DataFrame) -> None:
    """Apply signed deltas to `DAILY_REVENUE`, reading and rewriting only the affected monthly partitions."""
    month = F.expr("year(jour) * 100 + month(jour)")
    months = [value for (value,) in deltas_df.select(month).distinct().collect()]
    affected_folders = release.partition_folders(DAILY_REVENUE, months)
    release.declare(DAILY_REVENUE, deltas_df.schema)
    totals_df = _aggregate_daily_totals(
        deltas_df.unionByName(release.read(DAILY_REVENUE, affected_folders))
    ).filter("nb_commandes > 0")
    release.append(
        DAILY_REVENUE,
        totals_df.repartitionByRange("jour", "ville"),
        month,
        instead_of=affected_folders,
    )


def watch_quality(feed: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Maintain `HOURLY_QUALITY`: raw row counts and violations per rule, grouped by the hour the rows were sent.

    The state holds one row per hour, regardless of input volume or how late rows arrive.
    """
    violations = {
        "nb_sans_date": parse_date("date_commande", MIXED_FORMATS).isNull(),
        "nb_quantite": ~is_positive(parse_number("quantite")),
        "nb_prix": ~is_positive(parse_number("prix_unitaire")),
        "nb_statut": standard_status("statut") == UNKNOWN,
        "nb_sans_livreur": is_blank("id_livreur"),
    }
    hourly_df = feed.groupBy(F.window("emis_le", "1 hour")).agg(
        F.count("*").alias("nb_lignes"),
        *[F.count_if(condition).alias(name) for name, condition in violations.items()]
    )
    report_df = hourly_df.select(
        F.col("window.start").alias("heure"), "nb_lignes", *violations
    )
    return sink.start(
        "quality",
        report_df,
        lambda df, release: release.replace(HOURLY_QUALITY, df),
        "complete",
    )

"""Exact data profiling of the raw sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import normalise_text
from comptoir.operators.frames import create_literal_df, stored_bytes, union_all
from comptoir.operators.ordering import sort_into_slices, with_preceding_max
from comptoir.session import small_tasks
from comptoir.storage.scratch import materialize

# Target on-disk input size per task when counting distinct values.
BYTES_PER_TASK = 2 * 2**20


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, blank and distinct (raw and normalised) counts and the maximum length per string column.

    Aggregates by raw value, then by normalised value, then by column, so each table is scanned
    once and each distinct value is normalised once. The task count scales with input size to
    keep the number of distinct values per task bounded.
    """
    columns = [
        (table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    spark = next(iter(tables.values())).sparkSession

    def unpivot_table(table: str) -> DataFrame:
        indexed_columns = [
            (index, name)
            for index, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        stack_args = [
            arg
            for index, name in indexed_columns
            for arg in (F.lit(index), F.col(name))
        ]
        stack_expr = F.stack(F.lit(len(indexed_columns)), *stack_args).alias(
            "numero", "valeur"
        )
        return tables[table].select(stack_expr, F.lit(1).alias("nb"))

    # Add a zero-count placeholder row per column so that empty tables still appear in the profile.
    placeholders = [(index, None, 0) for index in range(len(columns))]
    unpivoted = union_all(
        [
            *map(unpivot_table, tables),
            create_literal_df(spark, placeholders, "numero int, valeur string, nb int"),
        ]
    )
    value_counts = unpivoted.groupBy("numero", "valeur").agg(F.sum("nb").alias("nb"))
    normalised_counts = value_counts.groupBy(
        "numero", normalise_text("valeur").alias("forme")
    ).agg(
        F.sum("nb").alias("nb"),
        F.count("valeur").alias("graphies"),
        F.max(F.length("valeur")).alias("longueur"),
    )
    column_stats = normalised_counts.groupBy("numero").agg(
        F.sum("nb").alias("nb_lignes"),
        F.expr("sum(if(forme is null, nb, 0))").alias("nb_nuls"),
        F.expr("sum(if(forme = '', nb, 0))").alias("nb_blancs"),
        F.sum("graphies").alias("nb_distincts"),
        F.count("forme").alias("nb_distincts_normalises"),
        F.max("longueur").alias("longueur_max"),
    )
    table_name, column_name = (
        F.get(F.lit(list(names)), "numero") for names in zip(*columns)
    )
    profile = column_stats.select(
        table_name.alias("table_name"),
        column_name.alias("colonne"),
        *column_stats.columns[1:]
    )
    total_bytes = sum(map(stored_bytes, tables.values()))
    with small_tasks(spark, total_bytes // BYTES_PER_TASK):
        return materialize(profile)


def measure_feed_lateness(raw_orders: DataFrame) -> DataFrame:
    """Compute the feed's lateness distribution, which shows how much data a watermark would drop.

    Lateness is how far a row's event time lags the maximum event time of earlier arrivals. For each
    lateness in hours (rounded up), returns the row count and `part_cumulee`, the cumulative share of rows.
    """
    sorted_events = sort_into_slices(
        raw_orders.select("arrivee", "emis_le").filter("emis_le is not null"),
        ["arrivee"],
    )
    lateness_hours = F.expr(
        "greatest(ceil(timestampdiff(microsecond, emis_le, plus_recent) / 3.6e9), 0)"
    )
    counts = (
        with_preceding_max(sorted_events, "emis_le", "plus_recent", [], ["arrivee"])
        .groupBy(lateness_hours.alias("retard_heures"))
        .agg(F.count("*").alias("nb_lignes"))
    )
    cumulative_share = F.expr(
        "sum(nb_lignes) over (order by retard_heures) / sum(nb_lignes) over ()"
    )
    return counts.withColumn("part_cumulee", cumulative_share)

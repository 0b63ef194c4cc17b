"""Exact medians, percentiles and ranks within groups of any size.

Spark's built-in `median` holds a group's values in one task's memory, and `rank` sorts a group in
one task. These functions instead use counts per distinct value, partitioned into value ranges (bands).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from comptoir.operators.lookup import Lookup, enrich
from comptoir.operators.ordering import SLICE_COLUMN, sum_before
from comptoir.storage.scratch import materialize

# Number of representable values per band, which bounds the size of each window partition.
VALUES_PER_BAND = 1_000_000


def build_value_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a histogram with one row per group and distinct integer or decimal value. Nulls sort first.

    `nb` is the number of rows with that value, `nb_below` the number of rows in the
    group with a smaller value, and `nb_total` the group's row count.
    """
    data_type = df.schema[value_col].dataType
    if not isinstance(data_type, DecimalType | IntegralType):
        raise TypeError(f"{value_col} must be an integer or a decimal")
    band_width = VALUES_PER_BAND / 10 ** getattr(data_type, "scale", 0)
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("nb"))
    banded = counts.withColumn(SLICE_COLUMN, F.floor(F.col(value_col) / band_width))
    return sum_before(banded, "nb", "nb_below", group_cols, [value_col]).drop(
        SLICE_COLUMN
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return a histogram aggregate for the smallest value with at least `percent`% of rows at or below it."""
    return F.min(
        F.when(
            F.expr(f"(nb_below + nb) * 100 >= nb_total * {percent}"), F.col(value_col)
        )
    )


def compute_group_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the unrounded `median` and the count (`nb_values`) of each group's non-null values."""
    histogram = build_value_histogram(
        df.filter(F.col(value_col).isNotNull()), group_cols, value_col
    )
    middle_values = histogram.filter(
        "nb_total between 2 * nb_below and 2 * (nb_below + nb)"
    )
    return middle_values.groupBy(*group_cols).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
        F.max("nb_total").alias("nb_values"),
    )


def with_group_medians(
    df: DataFrame, value_col: str, groupings: Mapping[str, str]
) -> DataFrame:
    """Add the median of `value_col` for several groupings, computed in a single pass.

    `groupings` maps each output column to the string column to group by. Null group keys get a null median.
    """
    group_keys = {
        f"_group_{name}": F.concat(F.lit(f"{name}:"), group_col)
        for name, group_col in groupings.items()
    }
    keyed = df.withColumns(group_keys)
    stacked = keyed.select(
        F.explode(F.array(*group_keys)).alias("_group"), value_col
    ).filter("_group is not null")
    # Materialize the medians so that Spark can tell they are small enough to broadcast.
    medians = materialize(
        compute_group_medians(stacked, ["_group"], value_col).select("_group", "median")
    )
    lookups = [
        Lookup(medians.toDF(group_key, name), group_key)
        for group_key, name in zip(group_keys, groupings)
    ]
    return enrich(keyed, *lookups).drop(*group_keys)


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending `value_col`, nulls last. Ties share a rank and leave gaps."""
    materialized = materialize(df)
    join_key = F.struct(*group_cols, value_col).alias("_key")
    ranks = build_value_histogram(materialized, group_cols, value_col).select(
        join_key, F.expr("nb_total - nb_below - nb + 1").alias(output_col)
    )
    return enrich(
        materialized.select("*", join_key),
        Lookup(ranks, "_key", no_larger_than=materialized, unique=True),
    ).drop("_key")

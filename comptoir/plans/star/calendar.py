"""Build the calendar dimension and join it to sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.dates import date_key
from comptoir.rules import DEFAULT_RULES, Rules


def day_code(day: date) -> int:
    """Convert a date to an integer date key in yyyymmdd format."""
    return day.year * 10_000 + day.month * 100 + day.day


def build_calendar_days(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Generate one row per day in the calendar range, with the dimension's attributes and a `date` column."""
    num_days = (rules.calendar_end - rules.calendar_start).days + 1
    holidays = ", ".join(f"date'{day}'" for day in rules.holidays)
    is_holiday = f"date in ({holidays})" if holidays else "false"
    is_ramadan = " or ".join(
        f"date between date'{start}' and date'{end}'"
        for start, end in rules.ramadan_periods
    )
    days = spark.range(num_days, numPartitions=1).selectExpr(
        f"date_add(date'{rules.calendar_start}', int(id)) as date"
    )
    return days.withColumn("id_date", date_key("date")).selectExpr(
        "id_date",
        "dayofmonth(date) as jour",
        "month(date) as mois",
        "quarter(date) as trimestre",
        "year(date) as annee",
        "weekofyear(date) as semaine",
        "date_format(date, 'EEEE') as libelle_jour",
        "date_format(date, 'MMMM') as libelle_mois",
        "weekday(date) >= 5 as est_weekend",
        f"{is_holiday} as est_ferie_maroc",
        f"{is_ramadan or 'false'} as periode_ramadan",
        "date",
    )


def dim_calendar(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the calendar dimension, with ISO weeks, English names, and weekend, holiday and Ramadan flags."""
    return build_calendar_days(spark, rules).drop("date")


def join_calendar(
    facts: DataFrame, *attributes: str, rules: Rules = DEFAULT_RULES, how: str = "inner"
) -> DataFrame:
    """Join attributes from `build_calendar_days` on `id_date`. Unmatched rows are dropped unless `how` is `left`.

    The calendar has one row per day regardless of data volume, so it is always broadcast.
    """
    if how == "inner":
        facts = facts.filter(
            F.col("id_date").between(
                day_code(rules.calendar_start), day_code(rules.calendar_end)
            )
        )
    days = build_calendar_days(facts.sparkSession, rules).select("id_date", *attributes)
    return facts.join(F.broadcast(days), "id_date", how)

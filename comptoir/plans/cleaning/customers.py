"""Customer cleaning rules: deduplication by e-mail, value standardisation and revenue segmentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import (
    DELIVERED,
    age_band,
    segment,
    standard_gender,
    valid_email,
)
from comptoir.functions.dates import age_in_years, parse_date
from comptoir.functions.numbers import total_or_zero, total
from comptoir.functions.text import normalise_text
from comptoir.operators.dedup import keep_last
from comptoir.operators.lookup import lookup
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.schemas import CUSTOMER_FIELDS


def sign_up_order() -> list[Column]:
    """Return the account sort keys: sign-up date (nulls last), then line number."""
    return [F.isnull("date_inscription"), F.col("date_inscription"), F.col("num_ligne")]


def prepare_accounts(raw: DataFrame) -> DataFrame:
    """Fill null customer fields with '', parse the sign-up date and add the normalised e-mail key `cle_email`."""
    filled = raw.selectExpr(
        "num_ligne", *[f"coalesce({field}, '') as {field}" for field in CUSTOMER_FIELDS]
    )
    return filled.withColumns(
        {
            "date_inscription": parse_date("date_inscription"),
            "cle_email": normalise_text("email"),
        }
    )


def deduplicate_accounts(raw: DataFrame) -> DataFrame:
    """Keep the last account per e-mail, ordered by `sign_up_order`. All blank e-mails share one key."""
    return keep_last(prepare_accounts(raw), ["cle_email"], sign_up_order())


def parse_valid_birth_date(text: Column | str, rules: Rules) -> Column:
    """Parse a birth date, returning null if it is unparseable or the age is outside the allowed range."""
    birth_date = parse_date(text)
    return F.when(
        age_in_years(birth_date, F.lit(rules.run_date)).between(
            rules.min_age, rules.max_age
        ),
        birth_date,
    )


def clean_customers(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per e-mail, with standardised gender, age and age band. Invalid birth dates and e-mails become null."""
    standardised = deduplicate_accounts(raw).withColumns(
        {
            "email": valid_email(F.col("email")),
            "date_naissance": parse_valid_birth_date("date_naissance", rules),
            "sexe": standard_gender("sexe"),
        }
    )
    with_age = standardised.withColumn(
        "age", age_in_years("date_naissance", F.lit(rules.run_date))
    )
    return with_age.withColumn("tranche_age", age_band(F.col("age"))).drop("cle_email")


def is_recent(df: DataFrame, date_col: str, rules: Rules) -> Column:
    """Check whether `date_col` is within the segmentation lookback period, which ends on the latest date in `df`.

    Anchoring the period to the data rather than today keeps segments meaningful when old data is reloaded.
    """
    return (
        F.col(date_col)
        >= df.agg(F.add_months(F.max(date_col), -rules.segment_months)).scalar()
    )


def with_segments(
    customers: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add each customer's recent delivered revenue `ca_12m` and the resulting `segment_client`.

    Orders from an account dropped as a duplicate are not reassigned to the
    retained account. `orders` is scanned twice, so it should be materialized.
    """
    recent_orders = orders.filter(
        (F.col("statut") == DELIVERED) & is_recent(orders, "date_commande", rules)
    )
    revenue = recent_orders.groupBy("id_client").agg(
        total("montant_ttc").alias("ca_12m")
    )
    return lookup(customers, revenue, "id_client", costly=True).withColumns(
        {
            "ca_12m": total_or_zero("ca_12m"),
            "segment_client": segment(total_or_zero("ca_12m"), rules),
        }
    )

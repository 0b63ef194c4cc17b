"""Reference data: order statuses, genders, age bands, customer segments and placeholder values."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.text import normalise_text, is_full_match, recode, strip
from comptoir.rules import Rules

# Placeholders for missing or unrecognised values.
UNKNOWN = "inconnu"
UNKNOWN_CITY = "Non renseignée"
UNKNOWN_CUSTOMER = "UNKNOWN"
UNKNOWN_CUSTOMER_KEY = 0
UNKNOWN_DRIVER = "-1"

DELIVERED = "livré"
CANCELLED = "annulé"
IN_PROGRESS = "en_cours"
RETURNED = "retourné"

# Maps each canonical order status to its raw values in the order feed (case-sensitive).
STATUS_SPELLINGS = {
    DELIVERED: ("livré", "livre", "LIVRE", "DONE"),
    CANCELLED: ("annulé", "annule", "KO"),
    IN_PROGRESS: ("en_cours", "OK"),
    RETURNED: ("retourné", "retourne"),
}

# Maps each canonical gender to its lowercased raw values in the customer export.
GENDER_SPELLINGS = {
    "m": ("m", "1", "h", "homme", "male"),
    "f": ("f", "0", "femme", "female"),
}

# Maps each age band to its inclusive upper bound. The labels are off by one year
# (25 is in "18-24") but are kept for compatibility with existing customer records.
AGE_BANDS = {
    "<18": 18,
    "18-24": 25,
    "25-34": 35,
    "35-44": 45,
    "45-54": 55,
    "55-64": 65,
    "65+": 200,
}

SEGMENTS = ("Gold", "Silver", "Bronze")

# Regex for a valid email address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


class Status(IntEnum):
    """Keys of the order status dimension."""

    DELIVERED = 1
    CANCELLED = 2
    RETURNED = 3
    IN_PROGRESS = 4
    UNKNOWN = 5


def has_status(*statuses: Status) -> Column:
    """Return whether a sale's `id_statut` is one of `statuses`."""
    return F.col("id_statut").isin([status.value for status in statuses])


def standard_status(text: Column | str) -> Column:
    """Map a raw status to its canonical value, or `inconnu` if unrecognised."""
    return recode(strip(text), STATUS_SPELLINGS, UNKNOWN)


def standard_gender(text: Column | str) -> Column:
    """Map a raw gender to `m`, `f` or `inconnu`."""
    return recode(normalise_text(text), GENDER_SPELLINGS, UNKNOWN)


def age_band(age: Column) -> Column:
    """Return the band for an age in years, or `inconnu` if the age is null."""
    return F.coalesce(
        *[F.when(age <= max_age, band) for band, max_age in AGE_BANDS.items()],
        F.lit(UNKNOWN)
    )


def valid_email(text: Column) -> Column:
    """Return the text if it is a valid email address without any cleaning, otherwise null."""
    return F.when(is_full_match(text, EMAIL_PATTERN), text)


def valid_phone(text: Column | str) -> Column:
    """Return the digits of a phone number, or null for placeholders (fewer than nine digits, or all identical)."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(is_full_match(digits, r"(?!(.)\1*+\z).{9,}"), digits)


def segment(revenue: Column, rules: Rules) -> Column:
    """Assign a customer segment based on revenue. Null revenue maps to Bronze."""
    gold, silver, bronze = SEGMENTS
    return (
        F.when(revenue >= rules.gold_from, gold)
        .when(revenue >= rules.silver_from, silver)
        .otherwise(bronze)
    )

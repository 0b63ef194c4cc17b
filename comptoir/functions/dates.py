"""Date parsing and integer date and month keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.text import is_full_match, extract_full_match

ISO_FORMAT = "yyyy-MM-dd"

# Order date formats, by priority. The first that yields a valid date is used,
# so 03/10/2024 is in March while 13/02/2024 is in February.
MIXED_FORMATS = (
    ISO_FORMAT,
    "M/d/yyyy",
    "MMM d yyyy",
    "d/M/yyyy",
    "yyyyMMdd",
    "MMMM d, yyyy",
    "d MMM yyyy",
    "yyyy-MM-dd HH:mm:ss",
)

# Regex for each date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[01][0-9]",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
    "d": "[0-3]?[0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}

# Full width of each field that can be extracted by position.
_FIELD_WIDTHS = {"yyyy": 4, "MMM": 3, "MM": 2, "M": 2, "dd": 2, "d": 2}
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_FORMAT_TOKEN_PATTERN = r"([A-Za-z])\1*"

# Only the first, most common formats use the fast path, because the JVM does not compile oversized generated code.
_NUM_FAST_PATH_FORMATS = 3


def _format_to_regex(date_format: str) -> str:
    return re.sub(
        _FORMAT_TOKEN_PATTERN, lambda match: _FIELD_PATTERNS[match.group()], date_format
    )


def _parse_fixed_width(text: Column, date_format: str) -> tuple[Column, Column] | None:
    """Return (match condition, date) for trimmed, fixed-width text, or None if the format is unsupported."""
    template, pattern, fields = "", "", {}
    for token in (
        match.group()
        for match in re.finditer(f"{_FORMAT_TOKEN_PATTERN}|.", date_format)
    ):
        if width := _FIELD_WIDTHS.get(token):
            field = F.substring(text, len(template) + 1, width)
            is_month_name = token == "MMM"
            fields[token[0]] = (
                F.find_in_set(F.lower(field), F.lit(_MONTH_NAMES)).cast("string")
                if is_month_name
                else field
            )
            template = template + "_" * width
            pattern = pattern + _FIELD_PATTERNS[token]
        elif token in "-/ ,":
            template = template + token
            pattern = pattern + token
        else:
            return None
    if len(fields) < 3:
        return None
    iso_text = (
        text
        if date_format == ISO_FORMAT
        else F.concat_ws("-", fields["y"], fields["M"], fields["d"])
    )
    return (F.octet_length(text) == len(template)) & is_full_match(
        text, pattern
    ), iso_text.try_cast("date")


def parse_date(text: Column | str, formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Parse a date using the first format that succeeds, or return null. Surrounding whitespace is ignored.

    A failed parse throws a costly Java exception, so each format is only tried on text that matches its regex.
    Spark's parser is still slow, so a fast path rearranges fixed-width text into ISO format and casts it instead.
    """
    text = F.col(text) if isinstance(text, str) else text

    def try_parse(date_format: str) -> Column:
        matches_format = is_full_match(text, _format_to_regex(date_format), padded=True)
        stripped = extract_full_match(text, _format_to_regex(date_format))
        parsed = (
            stripped.try_cast("date")
            if date_format == ISO_FORMAT
            else F.try_to_date(stripped, date_format)
        )
        fast_path = (
            _parse_fixed_width(text, date_format)
            if date_format in formats[:_NUM_FAST_PATH_FORMATS]
            else None
        )
        date_col = (
            F.when(*fast_path).when(matches_format, parsed)
            if fast_path
            else F.when(matches_format, parsed)
        )
        separator = re.search("[^A-Za-z]", date_format)
        return (
            F.when(text.contains(separator.group()), date_col)
            if separator
            else date_col
        )

    return F.coalesce(*map(try_parse, formats))


def month_key(date_col: Column | str) -> Column:
    """Return the month as a yyyymm integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`: 0 if negative, null if either date is null."""
    days = F.datediff(end, start)
    return F.when(days < 0, 0).otherwise(days)


def age_in_years(birth_date: Column | str, as_of_date: Column) -> Column:
    """Return the age on `as_of_date` in completed 365-day years."""
    return F.floor(F.datediff(as_of_date, birth_date) / 365).cast("int")

"""String trimming, case conversion, pattern matching and recoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters often typed without their accent in city names, and their unaccented equivalents.
ACCENTED_LETTERS = "èéêâàôîïüû"
UNACCENTED_LETTERS = "eeeaaoiiuu"

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Matches spaces and Latin-1 letters with a one-to-one case mapping.
_LATIN_WORDS_PATTERN = "[ A-Za-zÀ-ÖØ-Þà-öø-þ]*+"


def _starts_with_non_whitespace(text: Column | str) -> Column:
    """Cheaply check for a non-whitespace first character. May give false negatives, but never false positives."""
    text = F.col(text) if isinstance(text, str) else text
    return text.between("!", "\x7f") | text.between("\xa1", "\u167f")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Unlike `trim`, this includes tabs and non-breaking spaces."""
    # Trimming with a character list is slow even when there is nothing to trim.
    is_trimmed = _starts_with_non_whitespace(text) & _starts_with_non_whitespace(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, F.col(text) if isinstance(text, str) else text).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def normalise_text(text: Column | str) -> Column:
    """Strip and lowercase text for comparison."""
    return F.lower(strip(text))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return F.coalesce(
        ~_starts_with_non_whitespace(text) & (F.btrim(text, F.lit(WHITESPACE)) == ""),
        F.lit(True),
    )


def remove_accents(text: Column | str) -> Column:
    """Replace common accented lowercase letters with their unaccented equivalents."""
    return F.translate(text, ACCENTED_LETTERS, UNACCENTED_LETTERS)


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters: `Jeux D'Éveil`, `T-Shirts`, `3D`.

    `initcap` is much faster but only splits words on spaces, so it is used only for text made of letters and spaces.
    """
    words = F.regexp_extract_all(
        text, F.lit(f"([{_CASED_CHARS}]++|[^{_CASED_CHARS}]++)")
    )
    capitalised = F.transform(
        words,
        lambda word: F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        ),
    )
    return F.when(is_full_match(text, _LATIN_WORDS_PATTERN), F.initcap(text)).otherwise(
        F.array_join(capitalised, "")
    )


def is_full_match(text: Column | str, pattern: str, *, padded: bool = False) -> Column:
    """Return whether the entire text matches `pattern`. If `padded` is set, allow surrounding whitespace."""
    padding = _PADDING_PATTERN if padded else ""
    return F.regexp_like(text, F.lit(rf"\A{padding}(?:{pattern}){padding}\z"))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the stripped text if it fully matches `pattern`, otherwise an empty string."""
    return F.regexp_extract(
        text, rf"\A{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z", 1
    )


def recode(
    text: Column, variants_by_value: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map the text to the canonical value that lists it as a variant, falling back to `default`."""
    cases = [
        F.when(text.isin(*variants), value)
        for value, variants in variants_by_value.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def parse_flag(text: Column | str) -> Column:
    """Return true for the string `true` (case-insensitive) and false for anything else, including null."""
    return normalise_text(text).eqNullSafe("true")


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def choose_by_hash(text: Column | str, options: Sequence[str]) -> Column:
    """Select one of `options` by the text's MD5 hash, so the result is deterministic across runs and engines."""
    hash_value = F.conv(F.substring(F.md5(text), 1, 7), 16, 10).cast("int")
    return F.get(F.lit(list(options)), F.pmod(hash_value, F.lit(len(options))))

"""JSON catalogue documents of the form `{"produits": [{...}, ...]}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.numbers import PRICE_TYPE
from comptoir.functions.text import is_blank, is_full_match, parse_flag
from comptoir.operators.frames import with_columns_no_pushdown
from comptoir.sources.schemas import PRODUCT_FIELDS, to_ddl

QUARANTINED_CATALOGS = "quarantaine_catalogues"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Preserve the price's JSON type: the number 1e3 is a valid price, but the string "1e3" is not.
_PRODUCT_COLUMNS = {
    **dict.fromkeys(PRODUCT_FIELDS, "string"),
    "prix_catalogue": "variant",
}
_PRODUCT_TYPE = f"struct<{to_ddl(_PRODUCT_COLUMNS)}>"


def _parse_strict_json(text: Column, schema: str) -> Column:
    """Parse the text as exactly one JSON value with the given schema, returning null on failure.

    Spark's parser stops after the first value. Wrapping the text in an array forces it to consume all the input.
    """
    values = F.from_json(
        F.concat(F.lit("[null,"), text, F.lit(",null]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable so it is parsed once despite being referenced twice.
    return F.transform(
        F.array(values), lambda parsed: F.when(F.size(parsed) == 3, F.get(parsed, 1))
    )[0]


def parse_catalogs(documents: DataFrame) -> DataFrame:
    """Parse `contenu` into the variant array `produits`, or set the rejection reason `motif`."""
    text = F.col("contenu")
    items = _parse_strict_json(text, "struct<produits array<variant>>")["produits"]
    # Variants do not support duplicate object keys, so fall back to parsing the items as strings first.
    fallback_items = F.transform(
        _parse_strict_json(text, "struct<produits array<string>>")["produits"],
        lambda item: F.when(
            item.startswith("{"), F.to_variant_object(F.from_json(item, _PRODUCT_TYPE))
        ),
    )
    rejection_reason = (
        F.when(is_blank(text), "document_vide")
        .when(_parse_strict_json(text, "string").isNull(), "json_invalide")
        .otherwise("liste_absente")
    )
    parsed_df = with_columns_no_pushdown(
        documents, {"produits": F.coalesce(items, fallback_items)}
    )
    return parsed_df.withColumn(
        "motif", F.when(F.col("produits").isNull(), rejection_reason)
    )


def get_rejected_catalogs(parsed_df: DataFrame) -> DataFrame:
    """Return the documents from `parse_catalogs` that have no product list, with their raw text and `motif`."""
    return parsed_df.filter("produits is null").drop("produits")


def explode_catalog_products(parsed_df: DataFrame) -> DataFrame:
    """Return one row per product object with the document metadata, 1-based position `rang` and product fields.

    Missing fields are null. Invalid prices become null and invalid flags become false; the record is still kept.
    """
    passthrough_columns = [
        name
        for name in parsed_df.columns
        if name not in ("contenu", "produits", "motif")
    ]
    items = parsed_df.select(
        *passthrough_columns, F.posexplode("produits").alias("position", "item")
    )
    objects = with_columns_no_pushdown(
        items, {"item": F.col("item").try_cast(_PRODUCT_TYPE)}
    ).filter("item is not null")
    records = objects.selectExpr(*passthrough_columns, "position + 1 as rang", "item.*")
    return records.withColumns(
        {
            "prix_catalogue": _parse_price(F.col("prix_catalogue")),
            "actif": parse_flag("actif"),
        }
    )


def _parse_price(value: Column) -> Column:
    text = value.try_cast("string")
    has_valid_format = (F.schema_of_variant(value) != "STRING") | is_full_match(
        text, r"-?[0-9]+(?:\.[0-9]+)?"
    )
    return F.when(has_valid_format, text.try_cast(PRICE_TYPE))

"""Category and list price imputation for new products in the catalogue."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import parse_date
from comptoir.functions.text import normalise_text, is_blank
from comptoir.operators.dedup import keep_first
from comptoir.operators.lookup import lookup
from comptoir.plans.cleaning.products import standardize_categories
from comptoir.storage.scratch import materialize

_BRAND_SUPPLIER_COLUMNS = ("marque", "fournisseur")
_PRICE_ATTRIBUTES = (
    "categorie",
    "sous_categorie",
    *_BRAND_SUPPLIER_COLUMNS,
    "origine_pays",
)

# A term's vote weight for a category is the share of its products in that category, raised to this power.
_VOTE_EXPONENT = 4

_NUM_HASHED_FEATURES = 2**16


def _is_new(new_from: date) -> Column:
    return F.coalesce(parse_date("date_creation") >= F.lit(new_from), F.lit(False))


def _extract_terms(attributes: Sequence[str]) -> Column:
    """Return the distinct lowercase tokens from a product's name and attribute values."""
    name_tokens = F.regexp_extract_all(
        F.coalesce(F.lower("nom"), F.lit("")), F.lit(r"(\p{L}+)")
    )
    attribute_tokens = F.array_compact(
        F.array(
            *[F.concat(F.lit(f"{name}="), normalise_text(name)) for name in attributes]
        )
    )
    return F.array_union(name_tokens, attribute_tokens).alias("terms")


def predict_categories(raw_products: DataFrame, new_from: date) -> DataFrame:
    """Predict `categorie_prevue` for products that have no category or were created on or after `new_from`.

    Each name token, the brand and the supplier cast weighted votes for the categories they occur in among
    the training products. One highly predictive term outweighs many weak ones, whereas naive Bayes
    would accumulate their noise. Products with no known term fall back to the most frequent category.
    """
    needs_prediction = (is_blank("categorie") | _is_new(new_from)).alias("scored")
    standardized = standardize_categories(raw_products)
    products = materialize(
        standardized.select(
            "num_ligne",
            "categorie",
            needs_prediction,
            _extract_terms(_BRAND_SUPPLIER_COLUMNS),
        )
    )
    training_set = products.filter("not scored")
    scoring_set = products.filter("scored")

    term_counts = (
        training_set.selectExpr("explode(terms) as term", "categorie as choice")
        .groupBy("term", "choice")
        .count()
    )
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("term")) + 0.3)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    term_weights = term_counts.select(
        "term",
        "choice",
        F.pow(share, _VOTE_EXPONENT).cast("decimal(8,7)").alias("vote"),
    )
    weighted_terms = lookup(
        scoring_set.selectExpr("num_ligne", "explode(terms) as term"),
        materialize(term_weights),
        "term",
        "inner",
    )
    category_scores = weighted_terms.groupBy("num_ligne", "choice").agg(
        F.sum("vote").alias("votes")
    )
    predictions = keep_first(
        category_scores, ["num_ligne"], [F.desc("votes"), "choice"]
    )
    most_frequent_category = training_set.agg(
        F.mode("categorie", deterministic=True)
    ).scalar()
    return scoring_set.join(predictions, "num_ligne", "left").select(
        "num_ligne",
        "categorie",
        F.coalesce("choice", most_frequent_category).alias("categorie_prevue"),
    )


def estimate_prices(raw_products: DataFrame, new_from: date) -> DataFrame:
    """Predict `prix_estime` for products that have no valid price or were created on or after `new_from`.

    Fits a ridge regression of log price on name tokens and product attributes, using the remaining
    products as the training set. Predictions are clipped to the training price range.
    """
    price = F.col("prix_catalogue")
    valid_price = F.when((price > 0) & (price < math.inf), price)
    priced = standardize_categories(raw_products).withColumn("prix_reel", valid_price)
    labelled = priced.withColumns(
        {
            "scored": F.isnull("prix_reel") | _is_new(new_from),
            "label": F.log("prix_reel"),
        }
    )
    tokenized = materialize(
        labelled.select(
            "num_ligne",
            "prix_reel",
            "scored",
            "label",
            _extract_terms(_PRICE_ATTRIBUTES),
        )
    )
    products = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(tokenized)
    training_set = products.filter("not scored")
    scoring_set = products.filter("scored")
    num_samples, min_price, max_price = training_set.agg(
        F.count("*"), F.min("prix_reel"), F.max("prix_reel")
    ).first()
    estimate = F.lit(min_price).cast("double")
    if min_price != max_price:
        regression = LinearRegression(
            regParam=0.5 / num_samples, standardization=False, tol=1e-3, maxIter=40
        )
        scoring_set = regression.fit(training_set).transform(scoring_set)
        estimate = F.least(F.greatest(F.exp("prediction"), estimate), F.lit(max_price))
    return scoring_set.select("num_ligne", "prix_reel", estimate.alias("prix_estime"))

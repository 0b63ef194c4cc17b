"""Shared model training and feature encoding utilities."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.lookup import Lookup, enrich

_NUM_FOLDS = 5

# Smoothing strength: a key's observed rate outweighs the global prior beyond this many samples.
_PRIOR_WEIGHT = 20


def fit_logistic_regression(
    training_set: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over the features.

    Falls back to the smoothed base rate unless the training set contains both classes.
    """
    num_samples, num_positives = training_set.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_samples):
        return F.lit((num_positives + 1) / (num_samples + 2))
    features = [F.col(name).cast("double") for name in feature_cols]
    samples = training_set.select(
        array_to_vector(F.array(*features)), F.col(label_col).cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=1 / num_samples, tol=1e-4, maxIter=30).fit(
        samples
    )
    log_odds = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def with_target_encoding(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    is_training: Column,
    fold_by: str,
) -> DataFrame:
    """Add `<key>_rate` for each key column: the smoothed log-odds of `label_col` among training rows with that key.

    Each high-cardinality key, such as customer or product, becomes a single feature stored in a lookup table
    rather than in the model. Training rows are encoded out-of-fold to prevent target leakage; rows with the
    same `fold_by` value share a fold. Null and unseen keys fall back to the global prior.
    """
    label, fold = F.col(label_col), F.col("_fold")
    with_folds = df.withColumn(
        "_fold",
        F.when(is_training, F.pmod(F.hash(fold_by), F.lit(_NUM_FOLDS))).otherwise(
            _NUM_FOLDS
        ),
    )
    training_set = with_folds.filter(is_training)
    prior = training_set.agg((F.count_if(label) + 1) / (F.count("*") + 2)).first()[0]

    def compute_log_odds(positives: Column, negatives: Column) -> Column:
        return F.log(
            (positives + _PRIOR_WEIGHT * prior)
            / (negatives + _PRIOR_WEIGHT * (1 - prior))
        )

    out_of_fold_log_odds = F.array(
        *[
            compute_log_odds(
                F.count_if(label & (fold != held_out)),
                F.count_if(~label & (fold != held_out)),
            )
            for held_out in range(_NUM_FOLDS + 1)
        ]
    )
    lookups = [
        Lookup(
            training_set.groupBy(key).agg(out_of_fold_log_odds.alias(f"{key}_rate")),
            key,
        )
        for key in keys
    ]
    prior_log_odds = compute_log_odds(F.lit(0), F.lit(0))
    encodings = {
        f"{key}_rate": F.coalesce(F.get(f"{key}_rate", fold), prior_log_odds)
        for key in keys
    }
    return enrich(with_folds, *lookups).withColumns(encodings).drop("_fold")

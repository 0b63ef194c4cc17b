"""Helpers for reading corpus tables and training classifiers on their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.language import LanguageModel, fit_language_model
from comptoir.llm.toxicity import ToxicityModel, fit_toxicity_model

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`. It is expected to have at least the columns in `TABLE_SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    """Train a language identification model on the `lang` labels, excluding the holdout set."""
    return fit_language_model(docs_df.filter(~is_held_out()))


def train_toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the `toxic` labels, excluding the holdout set."""
    return fit_toxicity_model(docs_df, labels=labels_df.filter(~is_held_out()))

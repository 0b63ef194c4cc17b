"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus folder. All stages except the last
preserve their input columns. Documents are written as Parquet to the shared folder between stages,
so losing an executor only reruns tasks of the current stage. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.corpus import train_language_model, read_table, train_toxicity_model
from comptoir.llm.jobs import build_packing_manifest, open_secrets_ledger
from comptoir.llm.language import identify_languages
from comptoir.llm.secret_scan import redact_secrets
from comptoir.llm.simhash import drop_near_duplicates
from comptoir.llm.toxicity import score_toxicity
from comptoir.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts with no letters."""
    identified_df = identify_languages(
        _pack_input_columns(docs), train_language_model(docs)
    )
    return identified_df.filter("not rejected").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus `labels`. Null and empty texts are kept."""
    scored_df = score_toxicity(
        _pack_input_columns(docs),
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )
    return scored_df.filter("predicted = 0").select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to one row of its first document. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. `n_chars` is updated for redacted texts; other rows are unchanged."""
    return redact_secrets(docs, open_secrets_ledger(spark), length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences and return the manifest. A null or empty text yields only an EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus `documents` table and return the materialized final result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so an operator's output cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("document"))

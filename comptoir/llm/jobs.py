"""Jobs that apply the operators to the tables in a corpus directory, using production settings.

Each job processes a full table. Where an operator's output is large, the job returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.bpe import ID_TYPE, ByteBpe, encode_and_decode
from comptoir.llm.corpus import (
    is_held_out,
    train_language_model,
    read_table,
    train_toxicity_model,
)
from comptoir.llm.embedding_dedup import cluster_embeddings
from comptoir.llm.language import identify_languages
from comptoir.llm.packing import pack_documents
from comptoir.llm.search import quantise, search_top_k
from comptoir.llm.secret_scan import BASE_RULES, REPORT_RULES, BlobLedger
from comptoir.llm.sharding import assign_shards
from comptoir.llm.simhash import cluster_by_simhash
from comptoir.llm.token_counts import TokenCounter, count_tokens
from comptoir.llm.toxicity import score_toxicity
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Warehouse

LEDGER_CONFIG_KEY = "spark.comptoir.secrets.ledger"

TRAINING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 0

COUNTING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

QUANTISATION_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
MIN_COSINE_SIMILARITY = 0.98


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether it was rejected as unreliable."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a threshold of 0.5."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), ByteBpe(TRAINING_VOCABULARY)
    ).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantised inner product, excluding itself."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    quantised_df = embeddings_df.select(
        "vec_id", quantise("embedding", QUANTISATION_SCALE).alias("embedding")
    )
    return search_top_k(
        quantised_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        quantised_df,
        NUM_NEIGHBOURS,
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules, and spans for all rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned_df = open_secrets_ledger(spark).scan(
        read_table(spark, data_dir, "documents"), REPORT_RULES
    )
    return scanned_df.select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot after a deterministic shuffle balanced by row count."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    row_size = F.octet_length(content).cast("bigint") + ROW_OVERHEAD_BYTES
    docs_df = read_table(spark, data_dir, "documents")
    # Sorting reads its input twice, so the texts are reduced to a manifest first.
    manifest_df = materialize(
        docs_df.select(
            "doc_id", row_size.alias("size"), F.crc32(content).alias("text_crc32")
        )
    )
    return assign_shards(manifest_df, NUM_SHARDS).select(
        *manifest_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenCounter.from_file(COUNTING_VOCABULARY),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters_df = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep from each cluster."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY, within="label"
    )


def build_packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the chunks, with a checksum in place of their token ids."""
    chunks_df = pack_documents(
        docs_df, ByteBpe(TRAINING_VOCABULARY), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def open_secrets_ledger(spark: SparkSession) -> BlobLedger:
    """Open the ledger in the directory set by `spark.comptoir.secrets.ledger`, or an empty temporary one if unset."""
    ledger_dir = spark.conf.get(LEDGER_CONFIG_KEY, None)
    return BlobLedger(
        Warehouse(spark, ledger_dir) if ledger_dir else Warehouse.temporary(spark)
    )

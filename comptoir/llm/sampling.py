"""Size-limited stratified sampling of labelled texts for training classifiers."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.texts import sanitise_text
from comptoir.operators.dedup import keep_first
from comptoir.storage.scratch import materialize

_HASH_RANGE = 1 << 62


def sample_labelled_texts(
    texts_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to `max_rows` distinct texts totalling at most `max_bytes`, as columns `label` (string) and `text`.

    `texts_df` has key and text columns, and `labels_df` has key and label columns. Both limits are split equally
    across labels, regardless of class imbalance. Keys are sampled by hash, so the result does not depend on
    partitioning. Rows missing a key, label or text are dropped, as is any text that alone exceeds its label's byte
    budget. A key with several texts contributes one of them. Raises ValueError if there are more labels than
    `max_rows`.
    """
    texts_df = texts_df.toDF("key", "text")
    labels_df = labels_df.toDF("key", "label").dropna()
    labels_df = labels_df.withColumns(
        {"label": F.col("label").cast("string"), "lot": _sampling_hash("key")}
    )
    label_counts = dict(labels_df.groupBy("label").count().take(max_rows + 1))
    if len(label_counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    if not label_counts:
        return pa.schema({"label": pa.string(), "text": pa.string()}).empty_table()
    rows_per_label = max_rows // len(label_counts)
    bytes_per_label = max_bytes // len(label_counts)

    # Sample the keys first. There are at most `max_rows`, so they can be broadcast to avoid shuffling the texts.
    sampled_df = labels_df.filter(
        _is_sampled(
            {
                label: min(_HASH_RANGE, _HASH_RANGE * rows_per_label // count)
                for label, count in label_counts.items()
            }
        )
    )
    sampled_df = (
        sampled_df.distinct().orderBy("lot", "label").limit(max_rows).drop("lot")
    )
    sampled_df = texts_df.join(F.broadcast(sampled_df), "key").withColumn(
        "text", sanitise_text("text")
    )
    sampled_df = sampled_df.filter(
        F.octet_length("text").between(1, bytes_per_label)
    ).withColumn("lot", _sampling_hash("text"))
    distinct_df = materialize(
        keep_first(sampled_df, ["key", "label"], ["lot"])
        .select("lot", "label", "text")
        .distinct()
    )

    thresholds = dict.fromkeys(label_counts, 0)
    cumulative_rows = Counter()
    cumulative_bytes = Counter()
    for text_hash, label, num_bytes in sorted(
        distinct_df.select("lot", "label", F.octet_length("text")).collect()
    ):
        cumulative_rows[label] += 1
        cumulative_bytes[label] += num_bytes
        if (
            cumulative_rows[label] <= rows_per_label
            and cumulative_bytes[label] <= bytes_per_label
        ):
            thresholds[label] = text_hash + 1
    sample = distinct_df.filter(_is_sampled(thresholds)).toArrow()
    return sample.sort_by([("lot", "ascending"), ("label", "ascending")]).drop_columns(
        "lot"
    )


def _sampling_hash(col_name: str) -> Column:
    return F.pmod(F.xxhash64(col_name), F.lit(_HASH_RANGE))


def _is_sampled(thresholds: dict[str, int]) -> Column:
    threshold_by_label = F.create_map(
        *[F.lit(item) for pair in thresholds.items() for item in pair]
    )
    return F.col("lot") < threshold_by_label[F.col("label")]

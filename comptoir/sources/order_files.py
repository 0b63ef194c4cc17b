"""Extract marketplace order files. Each file name ends in a sequence number; higher numbers are more recent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.sources.csv_files import (
    get_valid_records,
    validate_records,
    get_rejected_records,
)
from comptoir.sources.documents import extract_file_number
from comptoir.sources.schemas import ORDER_FIELDS
from comptoir.storage.merged import MergedTable
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Release

QUARANTINED_ORDER_RECORDS = "quarantaine_fichiers_commandes"


def extract_orders(release: Release, records: DataFrame) -> DataFrame:
    """Return valid order records (`id_fichier`, `rang` and the eleven order fields) and quarantine the rest.

    Records from a file without a sequence number cannot be ordered, so they are also rejected.
    """
    missing_number_reason = F.when(F.isnull("id_fichier"), "fichier_sans_numero")
    records_with_file_id = validate_records(records, ORDER_FIELDS).withColumn(
        "id_fichier", extract_file_number("fichier")
    )
    records_with_reason = records_with_file_id.withColumn(
        "motif", F.coalesce("motif", missing_number_reason)
    )
    validated_df = materialize(
        records_with_reason.withColumn(
            "texte", F.when(F.isnotnull("motif"), F.col("texte"))
        )
    )
    MergedTable.append_only(QUARANTINED_ORDER_RECORDS).apply(
        release, get_rejected_records(validated_df)
    )
    return get_valid_records(validated_df).select(
        "id_fichier", F.col("rang").cast("int"), *ORDER_FIELDS
    )

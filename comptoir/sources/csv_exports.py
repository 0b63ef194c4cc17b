"""Write and read the shop's own CSV exports with a lossless text round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small: a multiline CSV file is not splittable, so a single task reads it.
ROWS_PER_FILE = 500_000


def write_export(df: DataFrame, folder: str) -> None:
    """Write the DataFrame as CSV files with a header. The output directory must not already exist."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read exported files with an explicit schema. Empty string fields are '', and `NA` is not treated as null.

    Raises on a missing path, a header that does not match the schema, or a malformed record.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).fillna("")

"""Convert between a directory of text files and a DataFrame with one document per row."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.storage.files import Folder

BYTE_ORDER_MARK = "\ufeff"

# For file streams: limit the micro-batch size and include files older than a week, which Spark ignores by default.
STREAM_OPTIONS = {"maxFilesPerTrigger": "10000", "maxFileAge": "36500d"}


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def extract_file_number(path: Column | str) -> Column:
    """Extract the numeric suffix of a file name such as `orders-0042.csv`, or null if there is none."""
    file_name = F.substring_index(path, "/", -1)
    return F.regexp_extract(
        file_name, r"((?:\A-)?[0-9]++)(?:\.[A-Za-z][A-Za-z0-9]*)*\z", 1
    ).try_cast("bigint")


def normalize_file_uri(uri_column: str) -> Column:
    """Normalize a file URI column and alias it as `fichier`. Spark emits both `file:/a` and `file:///a`."""
    return F.replace(uri_column, F.lit(":///"), F.lit(":/")).alias("fichier")


def list_input_files(df: DataFrame) -> DataFrame:
    """List a DataFrame's input files as `fichier`, including zero-byte files, which Spark's readers skip."""
    listing = pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    return df.sparkSession.createDataFrame(listing).select(normalize_file_uri("uri"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file at `path`, including empty files, with its URI `fichier` and text `contenu`.

    Raises if the path does not exist.
    """
    files = spark.read.schema("contenu string").text(path, wholetext=True)
    documents = files.select(normalize_file_uri("_metadata.file_path"), "contenu")
    empty_files = list_input_files(files).join(
        documents.select("fichier"), "fichier", "anti"
    )
    return documents.unionByName(empty_files.withColumn("contenu", F.lit("")))


def restore_documents(documents: DataFrame, folder: str, extension: str) -> None:
    """Write each archived document to `folder` as `<id_fichier>.<extension>`.

    Spark's writers do not support custom file names, so tasks write the files directly. Each write is
    atomic, and task retries are idempotent. A null document produces an empty file.
    """
    folder_uri = Folder(documents.sparkSession, folder).create_folder("")
    location = folder_uri.removeprefix("file:").replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(location)
        for batch in batches:
            for name, content in zip(*batch.columns):
                temp_path = posixpath.join(root, f"_draft-{uuid.uuid4().hex}")
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, posixpath.join(root, name.as_py()))
            yield batch.select(["name"])

    files = documents.select(
        F.format_string(f"%019d.{extension}", "id_fichier").alias("name"),
        F.coalesce("contenu", F.lit("")).alias("content"),
    )
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()

"""Parse CSV files as raw strings, preserving each record's position in its file.

Keep-last deduplication needs that position, and quarantining must distinguish records with too many
fields from those with too few. Spark's CSV reader supports neither and cannot split multiline
files, so external files are parsed with Spark's regular expression functions.

Fields are comma-delimited, and records end with LF or CRLF. A double-quoted field may contain commas,
line breaks and escaped (doubled) quotes. A leading byte order mark and empty lines are ignored.

Files are read line by line, so the result is independent of file size and block boundaries.
A quote that is still open at the end of the file, or after `LONGEST_RECORD` bytes, is considered
unterminated: it is kept as a literal, and each line it would have spanned becomes a separate record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from comptoir.functions.text import is_full_match
from comptoir.operators.frames import with_columns_no_pushdown
from comptoir.operators.lookup import enrich, lookup, build_exists_lookup
from comptoir.operators.ordering import SLICE_COLUMN, with_preceding_max, sum_before
from comptoir.sources.documents import (
    STREAM_OPTIONS,
    normalize_file_uri,
    list_input_files,
    strip_byte_order_mark,
)
from comptoir.storage.scratch import materialize

LONGEST_RECORD = 64 * 2**20

_LINES_PER_SLICE = 100_000

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}")?+{_UNQUOTED_TEXT_PATTERN}'

# Matches a record whose quoted fields contain no special characters, so the quotes can be stripped.
_SIMPLE_FIELD_PATTERN = r'(?:"[^",\r\n]*+"|[^",\r\n]*+)'
_SIMPLE_RECORD_PATTERN = f"{_SIMPLE_FIELD_PATTERN}(?:,{_SIMPLE_FIELD_PATTERN})*+"

# Match a line that ends inside a quoted field, when it starts outside or inside one, respectively.
_OPENS_QUOTE_PATTERN = (
    f'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}'
)
_CONTINUES_QUOTE_PATTERN = f'{_QUOTED_TEXT_PATTERN}(?:"[^,]*+,{_OPENS_QUOTE_PATTERN})?'


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    needs_quotes = record.contains('"') & ~is_full_match(record, _SIMPLE_RECORD_PATTERN)
    return F.when(needs_quotes, F.transform(raw_fields, unquote)).otherwise(
        F.split(F.replace(record, F.lit('"')), ",")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into records (see `assemble_records`). Raises if the path does not exist."""
    lines = _read_lines(spark.read, path)
    return assemble_records(lines, list_input_files(lines))


def split_records(documents: DataFrame) -> DataFrame:
    """Split CSV documents (`fichier`, `contenu`) into records (see `assemble_records`)."""
    exploded_lines = F.posexplode(
        F.split(strip_byte_order_mark(F.col("contenu")), "\n")
    ).alias("place", "contenu")
    lines = documents.select("fichier", exploded_lines).withColumn(
        SLICE_COLUMN, F.expr(f"place div {_LINES_PER_SLICE}")
    )
    return assemble_records(lines.drop("place"), documents.select("fichier"))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files arriving in a directory. Parse each micro-batch with `assemble_records`."""
    return _read_lines(spark.readStream.options(**STREAM_OPTIONS), folder)


def _read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line with its source file and its block offset as `_slice`."""
    lines = reader.schema("contenu string").text(path, lineSep="\n")
    block_offset = F.col("_metadata.file_block_start").alias(SLICE_COLUMN)
    return lines.select(
        normalize_file_uri("_metadata.file_path"), block_offset, "contenu"
    )


def assemble_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Assemble the lines of `files` into numbered records, using one task per block.

    Returns `fichier`, the header fields `entete`, the record position `rang` (0 for the header)
    and the raw text `texte`. A file with no records produces one row with only `fichier` set.
    """
    line = F.col("contenu")
    opens_quote = line.contains('"') & is_full_match(line, _OPENS_QUOTE_PATTERN)
    continues_quote = ~line.contains('"') | is_full_match(
        line, _CONTINUES_QUOTE_PATTERN
    )
    text = F.when(line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")).otherwise(
        F.make_valid_utf8(line)
    )
    columns = ("fichier", "rang", text.alias("texte"))
    indexed_df = materialize(
        lines.withColumns(
            {"_line": F.monotonically_increasing_id(), "_opens": opens_quote}
        )
    )
    if indexed_df.filter("_opens").isEmpty():
        records = _number_single_lines(indexed_df).select(*columns)
    else:
        flagged_df = materialize(indexed_df.withColumn("_stays_open", continues_quote))
        records = materialize(_join_quoted_lines(flagged_df).select(*columns))
    first_records = records.filter("rang = 0").select(
        "fichier", _split_fields(F.col("texte")).alias("entete")
    )
    headers = materialize(first_records.join(files, "fichier", "full"))
    return lookup(records, headers, "fichier").unionByName(
        headers.filter("entete is null"), allowMissingColumns=True
    )


def _number_single_lines(lines: DataFrame) -> DataFrame:
    """Number single-line records. Lines are only shuffled if empty lines separate records within a block."""
    non_empty_lines = lines.filter(~F.col("contenu").isin("", "\r"))
    block_keys = ["fichier", SLICE_COLUMN]
    aggregations = (
        F.count("*").alias("_size"),
        F.min("_line").alias("_first"),
        F.max("_line").alias("_last"),
    )
    block_stats = materialize(non_empty_lines.groupBy(*block_keys).agg(*aggregations))
    if not block_stats.filter("_last - _first >= _size or fichier is null").isEmpty():
        return materialize(
            _number_records(lines.withColumn("_continues", F.lit(False)))
        )
    offset_expr = f"sum(_size) over (partition by fichier order by {SLICE_COLUMN}) - _size - _first as _shift"
    lines_with_offset = lookup(
        non_empty_lines,
        materialize(block_stats.selectExpr(*block_keys, offset_expr)),
        block_keys,
    )
    return lines_with_offset.withColumn("rang", F.col("_line") + F.col("_shift"))


def _number_records(lines: DataFrame) -> DataFrame:
    """Add the record position `rang` to each line and drop empty lines between records."""
    record_lines = lines.filter(F.col("_continues") | ~F.col("contenu").isin("", "\r"))
    flagged_df = record_lines.withColumn("_starts", F.expr("int(not _continues)"))
    cumulative_df = sum_before(
        flagged_df, "_starts", "_started", ["fichier"], ["_line"]
    )
    return cumulative_df.select(
        *lines.columns, F.expr("_started + _starts - 1").alias("rang")
    )


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Assemble multiline records. Unterminated quotes are resolved first, so no group exceeds one valid record."""
    record_keys = ["fichier", "rang"]
    ends_in_quotes = F.expr("if(_continues, _stays_open, _opens)")
    numbered_df = materialize(_number_records(_mark_continuations(lines)))
    is_multiline = F.col("_continues") | F.col("_opens")
    is_unterminated = F.bool_and(ends_in_quotes) | (
        F.sum(F.octet_length("contenu") + 1) > LONGEST_RECORD
    )
    unterminated_df = (
        numbered_df.filter(is_multiline)
        .groupBy(*record_keys)
        .agg(is_unterminated.alias("_stray"))
        .filter("_stray")
        .select(*record_keys)
    )
    if not unterminated_df.isEmpty():
        flagged_df = enrich(
            numbered_df, build_exists_lookup(materialize(unterminated_df), "_stray")
        ).drop("rang")
        corrected_flags = {
            name: F.col(name) & F.isnull("_stray") for name in ("_continues", "_opens")
        }
        numbered_df = materialize(
            _number_records(flagged_df.withColumns(corrected_flags))
        )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(SLICE_COLUMN, "_line", "contenu"))
    )
    multiline_df = (
        numbered_df.filter(is_multiline)
        .groupBy(*record_keys)
        .agg(F.array_join(sorted_lines["contenu"], "\n").alias("contenu"))
    )
    return (
        numbered_df.filter(~is_multiline)
        .select(*multiline_df.columns)
        .unionByName(multiline_df)
    )


def _mark_continuations(lines: DataFrame) -> DataFrame:
    """Add a `_continues` flag indicating whether a line starts inside a quoted field.

    Each line preserves, toggles or resets the quote state to a fixed value. The state at the start
    of a line is therefore derived from the last reset and the number of toggles since.
    """
    flagged_df = lines.withColumn("_flip", F.expr("int(_opens and not _stays_open)"))
    cumulative_df = sum_before(flagged_df, "_flip", "_flips", ["fichier"], ["_line"])
    state_reset = F.expr(
        f"if(_opens = _stays_open, struct({SLICE_COLUMN}, _line, int(_opens) - _flips as shift), null)"
    )
    state_df = with_preceding_max(
        cumulative_df.withColumn("_settles", state_reset),
        "_settles",
        "_settled",
        ["fichier"],
        ["_line"],
    )
    return state_df.select(
        *lines.columns,
        F.expr("(coalesce(_settled.shift, 0) + _flips) & 1 = 1").alias("_continues"),
    )


def validate_records(
    records: DataFrame, fields: Sequence[str], *, exact_header: bool = True
) -> DataFrame:
    """Split each record into one string column per field and set the rejection reason `motif` if it is invalid.

    Empty and missing fields become ''. A file is rejected as a single row unless its header equals
    `fields` or, when `exact_header` is False, contains all of them. A record is rejected
    if it has more fields than the header.
    """
    header = F.col("entete")
    expected_header = F.lit(list(fields))
    is_exact_match = header == expected_header
    is_valid_header = (
        is_exact_match
        if exact_header
        else is_exact_match | (F.size(F.array_except(expected_header, header)) == 0)
    )
    is_header_row = F.coalesce("rang", F.lit(0)) == 0
    filtered_df = records.filter(
        F.when(is_valid_header, ~is_header_row).otherwise(is_header_row)
    )
    rejection_reason = (
        F.when(header.isNull(), "fichier_vide")
        .when(is_header_row, "entete_invalide")
        .when(F.size("cellules") > F.size(header), "trop_de_cellules")
    )
    reordered_fields = F.transform(
        expected_header,
        lambda field: F.get(
            "cellules", F.array_position(header, field).cast("int") - 1
        ),
    )
    parsed_df = with_columns_no_pushdown(
        filtered_df, {"cellules": _split_fields(F.col("texte"))}
    )
    aligned_df = parsed_df.withColumns(
        {
            "motif": rejection_reason,
            "cellules": F.when(is_exact_match, F.col("cellules")).otherwise(
                reordered_fields
            ),
        }
    )
    field_exprs = [
        f"coalesce(get(cellules, {index}), '') as {field}"
        for index, field in enumerate(fields)
    ]
    return aligned_df.selectExpr("fichier", "rang", *field_exprs, "motif", "texte")


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records from `validate_records`: `fichier`, `rang` and the field columns."""
    return validated_df.filter("motif is null").drop("motif", "texte")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected files and records from `validate_records`: `fichier`, `rang`, `motif` and `texte`."""
    return validated_df.filter("motif is not null").select(
        "fichier", F.col("rang").cast("bigint"), "motif", "texte"
    )

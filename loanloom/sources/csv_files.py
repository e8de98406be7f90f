"""Parse CSV files with a header and one record per line.

Spark's CSV reader does not expose line numbers, silently repairs malformed quoting, supports only
one null token and strips leading tabs along with leading spaces. This module instead reads files as
numbered lines, then validates, splits and casts them to a declared schema with column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from loanloom.functions.numbers import INTEGER_PATTERN, matches_padded, parse_number
from loanloom.operators.joins import Lookup
from loanloom.operators.reshape import COLUMN_NAME, crosstab
from loanloom.schema import CSV_LINES_SCHEMA
from loanloom.workspace import checkpoint

# Tokens parsed as null, matching the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possible parse outcomes for a line.
ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
WRONG_HEADER = "wrong_header"
PARSE_OUTCOMES = (ACCEPTED, REJECTED, SKIPPED, WRONG_HEADER)

# Column type, indexed by the highest rank among its values: null, integer, decimal or text.
TYPES_BY_RANK = (DoubleType(), LongType(), DoubleType(), StringType())

# These patterns never backtrack, so a line of any length is matched in a single pass.
_QUOTED_TEXT_PATTERN = r'(?:[^"]+|"")*+'
_UNQUOTED_TEXT_PATTERN = r'(?>[^,"]*)'
_FIELD_PATTERN = rf' *+(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+ *+"{_QUOTED_TEXT_PATTERN}\z'
_FIELD_CONTENT_PATTERN = (
    rf' *+"?+((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?+,'
)


def is_line_table(path: str) -> bool:
    """Return whether ``path`` names a Parquet table of numbered lines rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from CSV files or a line table.

    If ``file_names`` is given, all other files are skipped without being opened.
    """
    file_filter = (
        F.lit(True) if file_names is None else F.col("file_name").isin(*file_names)
    )
    if is_line_table(path):
        return spark.read.schema(CSV_LINES_SCHEMA).parquet(path).where(file_filter)
    return add_line_numbers(add_file_metadata(spark.read.text(path)).where(file_filter))


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and block offset to lines read directly from the text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines from ``add_file_metadata`` per file, keeping large files partitioned.

    A line's number is its position in its block plus the line counts of the file's earlier blocks.
    """
    indexed_df = checkpoint(
        lines_df.withColumn("serial", F.monotonically_increasing_id())
    )
    block_stats_df = indexed_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = block_stats_df.select(
        "file_name", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    joined_df = Lookup(checkpoint(offsets_df), ["file_name", "block"]).attach(
        indexed_df
    )
    return joined_df.withColumn("line_no", F.col("serial") + F.col("shift")).select(
        CSV_LINES_SCHEMA.names
    )


def is_complete_record(text: Column) -> Column:
    """Return whether ``text`` is a well-formed CSV record with any number of fields."""
    return text.rlike(_COMPLETE_RECORD_PATTERN)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether ``text`` is well-formed except for an unclosed quote in its last field."""
    return text.rlike(_UNCLOSED_QUOTE_PATTERN)


def line_hash() -> Column:
    """Return a hash of ``line_text``, used to detect changes to previously loaded lines."""
    return F.xxhash64("line_text").alias("line_hash")


def parse_lines(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Assign each line an ``outcome`` and parse accepted lines into ``schema`` by position.

    Headers and blank lines are skipped. Lines with too many fields, or with quotes that do not
    enclose a whole field, are rejected and retain their ``line_text``. Short lines are padded with
    nulls, and missing or uncastable values become null. The ``keep`` columns are passed through.
    """
    decoded_df = _split(lines_df, schema).select(
        *_line_metadata_columns(),
        *keep,
        *(
            _decode_field(f"get(fields, {i})").alias(name)
            for i, name in enumerate(schema.names)
        ),
    )
    return decoded_df.withColumns(
        {
            field.name: typed(F.col(field.name), field.dataType)
            for field in schema
            if not isinstance(field.dataType, StringType)
        }
    )


def infer_types(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Infer the narrowest type that fits each column, and count its values by type."""
    fields_df = (
        _split(lines_df, schema).where(F.col("outcome") == ACCEPTED).select("fields")
    )
    padded_fields = F.array(*(F.get("fields", i) for i in range(len(schema))))
    value_counts_df = (
        fields_df.select(F.posexplode(padded_fields)).groupBy("pos", "col").count()
    )
    zero_counts_df = lines_df.sparkSession.range(len(schema), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )

    text = _decode_field("col")
    value_type = (
        F.when(text.isNull(), "missing")
        .when(parse_number(text).isNull(), "text")
        .when(matches_padded(text, INTEGER_PATTERN), "integer")
        .otherwise("decimal")
    )
    classified_df = value_counts_df.union(zero_counts_df).select(
        F.get(F.lit(schema.names), "pos").alias(COLUMN_NAME),
        value_type.alias("kind"),
        "count",
    )
    count_columns = {
        kind: f"{kind}_count" for kind in ("missing", "integer", "decimal", "text")
    }
    type_counts_df = crosstab(
        classified_df, [COLUMN_NAME], "kind", "count", count_columns
    ).fillna(0)
    inferred_type = (
        F.when(F.col("text_count") > 0, "string")
        .when((F.col("integer_count") > 0) & (F.col("decimal_count") == 0), "integer")
        .otherwise("double")
    )
    return type_counts_df.select(
        COLUMN_NAME, inferred_type.alias("inferred_type"), *count_columns.values()
    )


def validate_header(
    header: Column, required_columns: Sequence[str]
) -> tuple[Column, Column]:
    """Return the header's trimmed, lowercase ``names`` and rejection ``reason`` (null if valid)."""
    names = F.transform(
        _extract_raw_fields(header),
        lambda name: F.lower(F.trim(_unescape_quotes(name))),
    )
    missing_columns = F.array_except(
        F.lit(list(required_columns)).cast("array<string>"), names
    )
    reason = (
        F.when(header.isNull(), "no header")
        .when(~header.rlike(_COMPLETE_RECORD_PATTERN), "badly quoted header")
        .when(F.array_contains(names, ""), "empty column name")
        .when(F.array_distinct(names) != names, "repeated column name")
        .when(
            F.array_size(missing_columns) > 0,
            F.concat(F.lit("lacks "), F.array_join(missing_columns, ", ")),
        )
    )
    return names.alias("names"), reason.alias("reason")


def parse_lines_by_header(lines_df: DataFrame) -> DataFrame:
    """Parse lines like ``parse_lines``, but into a ``cells`` map of column name to string value.

    Each input line must have its file's header in the ``names`` column.
    """
    line = F.col("line_text")
    raw_fields = F.col("raw")
    outcome = (
        F.when((F.col("line_no") == 1) | (F.trim(line) == ""), SKIPPED)
        .when(
            line.rlike(_COMPLETE_RECORD_PATTERN)
            & (F.array_size(raw_fields) <= F.array_size("names")),
            ACCEPTED,
        )
        .otherwise(REJECTED)
    )

    def decode_value(_: Column, field: Column) -> Column:
        return F.when(~field.isin(*NULL_TOKENS), _unescape_quotes(field))

    is_accepted = F.col("outcome") == ACCEPTED
    cells = F.when(
        is_accepted,
        F.map_from_arrays("names", F.zip_with("names", raw_fields, decode_value)),
    )
    return (
        lines_df.withColumn("raw", _extract_raw_fields(line))
        .withColumn("outcome", outcome)
        .select(*_line_metadata_columns(), cells.alias("cells"))
    )


def infer_type_rank(text: Column) -> Column:
    """Return the index in ``TYPES_BY_RANK`` of the narrowest type that fits the value."""
    is_integer = (
        matches_padded(text, INTEGER_PATTERN) & text.try_cast("long").isNotNull()
    )
    is_number = parse_number(text).isNotNull()
    return F.when(text.isNull(), 0).when(is_integer, 1).when(is_number, 2).otherwise(3)


def typed(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return F.when(
            matches_padded(text, INTEGER_PATTERN, " "), text.try_cast(data_type)
        )
    if isinstance(data_type, DoubleType):
        return parse_number(text, " ")
    return text.try_cast(data_type)


def _line_metadata_columns() -> list[Column | str]:
    """Return the per-line metadata columns. Accepted lines do not need to retain their raw text."""
    retained_text = F.when(F.col("outcome") != ACCEPTED, F.col("line_text")).alias(
        "line_text"
    )
    return ["file_name", "line_no", "outcome", retained_text, line_hash()]


def _split(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add each line's ``outcome`` and, if it is accepted, its ``fields`` without outer quotes."""
    line = F.col("line_text")
    header_matches = _normalize_column_names(line) == F.lit(
        [name.lower() for name in schema.names]
    )
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(schema) - 1}}}+\z"
    )
    outcome = (
        F.when(
            F.col("line_no") == 1,
            F.when(header_matches, SKIPPED).otherwise(WRONG_HEADER),
        )
        .when(F.trim(line) == "", SKIPPED)
        .when(is_well_formed, ACCEPTED)
        .otherwise(REJECTED)
    )
    classified_df = lines_df.withColumn("outcome", outcome)
    return classified_df.withColumn(
        "fields", F.when(F.col("outcome") == ACCEPTED, _extract_raw_fields(line))
    )


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )


def _normalize_column_names(header: Column) -> Column:
    """Trim and lowercase header names, replacing non-alphanumeric characters with underscores."""
    return F.transform(
        _extract_raw_fields(header),
        lambda name: F.regexp_replace(F.lower(F.trim(name)), r"\W", "_"),
    )


def _decode_field(field_sql: str) -> Column:
    """Convert null tokens to null and unescape quotes in a raw field given as a SQL expression."""
    return F.expr(
        f"""if({field_sql} IN {NULL_TOKENS}, NULL, replace({field_sql}, '""', '"'))"""
    )


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))

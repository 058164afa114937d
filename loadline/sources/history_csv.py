"""Readers for history CSVs: team uploads, validated line by line, and trusted training files.

Neither format has multiline fields, so large files can be split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from loadline import schemas
from loadline.functions.basics import (
    all_of,
    with_pushdown_barrier,
    finite,
    null_if_empty,
)
from loadline.operators.ordered import exclusive_prefix_sum
from loadline.session import parallelism
from loadline.sources.uploads import upload_id
from loadline.workspace import materialize

OK = "ok"
BAD_LINE = "bad_line"
BAD_HEADER = "bad_header"

HEADER_LINE = ",".join(schemas.HISTORY_HEADER)

# CSV dialect used to both read and write training files.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Required text format for each data type. Spark's casts alone are too permissive.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

_SPLIT_KEY = ["_file", "_split_start"]


def csv_export_columns(byte_order_mark: bool = False) -> list[Column]:
    """Return the history columns aliased to their header names, for writing with CSV_OPTIONS.

    Spreadsheets need a byte order mark (BOM) to display Korean text. Prepending it to the first
    column name puts it at the start of every output file.
    """
    first, *rest = schemas.HISTORY_HEADER
    names = "\ufeff" * byte_order_mark + first, *rest
    return [col(column).alias(name) for column, name in zip(schemas.HISTORY_DAY, names)]


def read_daily_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and number the raw records of each ``work_date``'s export file, including headers.

    Files are read line by line in splits. A line preceded by an odd number of quotes continues the
    previous record. A split may start inside a quoted field, so its records are counted for both
    quote parities, and per-split aggregates determine which count applies. Only multiline records
    need to be reassembled.
    """
    split_key = ["date", "_split_start"]
    order_by = ["_read_order"]
    date = regexp_extract("_metadata.file_path", r"/work_date=([^/]*)/[^/]*\z", 1)
    running_window = (
        Window.partitionBy(*split_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = materialize(
        spark.read.text(path, lineSep="\n")
        .select("value", date.alias("date"), *_split_position_columns())
        .withColumn("flips", regexp_count("value", lit('"')) % 2)
        .withColumn("parity", exclusive_prefix_sum("flips", split_key, order_by) % 2)
        .withColumn("odd", F.sum("parity").over(running_window))
        .withColumn("even", row_number().over(running_window) - col("odd"))
    )
    records_started = expr("if(first_parity = 0, even, odd)")
    splits = materialize(
        lines.groupBy(*split_key)
        .agg(
            F.sum("flips").alias("flips"),
            *(F.max(name).alias(name) for name in ("odd", "even")),
        )
        .withColumn(
            "first_parity",
            exclusive_prefix_sum("flips", ["date"], ["_split_start"]) % 2,
        )
        .withColumn(
            "before", exclusive_prefix_sum(records_started, ["date"], ["_split_start"])
        )
        .select(*split_key, "first_parity", "before")
    )
    lines = lines.join(splits, split_key).withColumn(
        "record_no", col("before") + records_started
    )
    is_single_line = expr("parity = first_parity and flips = 0")
    sorted_lines = sort_array(collect_list(struct("_split_start", *order_by, "value")))[
        "value"
    ]
    multiline_groups = lines.filter(~is_single_line).groupBy("date", "record_no")
    records = lines.filter(is_single_line).select("date", "record_no", "value")
    # Every export file starts with a BOM. Restore it, since the text reader strips it.
    text = concat(when(col("record_no") == 1, "\ufeff").otherwise(""), "value")
    driver_id = when(col("record_no") > 1, substring_index("value", ",", 1))
    return records.union(multiline_groups.agg(array_join(sorted_lines, "\n"))).select(
        col("date").try_cast("date").alias("work_date"),
        "record_no",
        driver_id.try_cast("bigint").alias("driver_id"),
        text.alias("record_text"),
    )


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trusted CSV files, such as an export, failing fast on an invalid header or value."""
    column_types = dict(zip(schemas.HISTORY_HEADER, schemas.HISTORY_DAY.values()))
    scan = spark.read.csv(
        path,
        schemas.ddl(column_types),
        mode="FAILFAST",
        enforceSchema=False,
        **CSV_OPTIONS,
    )
    return scan.withColumnsRenamed(
        dict(zip(schemas.HISTORY_HEADER, schemas.HISTORY_DAY))
    )


def read_training_history(spark: SparkSession, path: str) -> DataFrame:
    """Read training files as history, assigning ``record_id`` in order of file and position."""
    rows = _materialize_with_positions(read_training_csv(spark, path))
    splits = _aggregate_splits(rows).withColumn(
        "_rows_before", exclusive_prefix_sum("_rows", [], _SPLIT_KEY)
    )
    return rows.join(splits, _SPLIT_KEY).select(
        _row_number().alias("record_id"), *schemas.HISTORY_DAY
    )


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.csv`` files as numbered lines with a per-file ``header_ok`` flag."""
    scan = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").select(
        col("_metadata.file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("uploaded_at"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines = _materialize_with_positions(scan)
    starts_with_header = min_by(col("line") == HEADER_LINE, "_read_order").alias(
        "header_ok"
    )
    file_window = Window.partitionBy("_file").orderBy("_split_start")
    splits = _aggregate_splits(lines, starts_with_header).withColumns(
        {
            "_rows_before": exclusive_prefix_sum("_rows", ["_file"], ["_split_start"]),
            "header_ok": F.first("header_ok").over(file_window),
        }
    )
    return lines.join(splits, _SPLIT_KEY).select(
        upload_id("file_name").alias("file_id"),
        "file_name",
        "uploaded_at",
        "header_ok",
        _row_number().cast("int").alias("line_no"),
        "line",
    )


def _materialize_with_positions(scan: DataFrame) -> DataFrame:
    """Materialize a file scan with each row's split and a sequential ID within that split."""
    file_path = col("_metadata.file_path").alias("_file")
    return materialize(scan.select("*", file_path, *_split_position_columns()))


def _split_position_columns() -> list[Column]:
    start = col("_metadata.file_block_start")
    return [
        start.alias("_split_start"),
        monotonically_increasing_id().alias("_read_order"),
    ]


def _aggregate_splits(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("_rows"),
        F.min("_read_order").alias("_first_read"),
        *aggregates,
    )


def _row_number() -> Column:
    return col("_rows_before") + col("_read_order") - col("_first_read") + 1


def read_archive_lines(history_files: DataFrame) -> DataFrame:
    """Read lines like ``read_folder_lines``, but from a table that stores each file's text.

    Lines are repartitioned so that a large file is not validated by a single task.
    """
    lines = split(regexp_replace("csv_text", r"^\x{FEFF}", ""), r"\r?\n")
    return (
        history_files.withColumn("lines", lines)
        .withColumn("header_ok", get("lines", 0) == HEADER_LINE)
        .select(
            "file_id",
            "file_name",
            "uploaded_at",
            "header_ok",
            posexplode_outer("lines").alias("line_no", "line"),
        )
        .withColumn("line_no", col("line_no") + 1)
        .repartition(parallelism(history_files.sparkSession), "file_id", "line_no")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines after the header, adding ``status`` and, if valid, typed values."""
    columns = schemas.HISTORY_DAY
    is_well_formed = col("header_ok") & col("line").rlike(_line_pattern())
    fields = regexp_extract_all(concat("line", lit(",")), lit(f"{_FIELD_PATTERN},"))
    raw_values = {name: get("_texts", index) for index, name in enumerate(columns)}
    values = struct(
        *(
            _cast_field(raw_values[name], dtype).alias(name)
            for name, dtype in columns.items()
        )
    )

    # The regex cannot detect invalid dates, such as February 30, or numeric overflow.
    in_range = all_of(
        isnull(raw_values[name]) | isnotnull(f"_values.{name}")
        for name, dtype in columns.items()
        if dtype in _TYPE_PATTERNS
    )
    status = (
        when(~col("header_ok"), BAD_HEADER)
        .when(isnotnull("_texts") & in_range, OK)
        .otherwise(BAD_LINE)
    )
    return (
        lines.filter((col("line_no") > 1) & (col("line") != ""))
        .withColumn(
            "_texts",
            with_pushdown_barrier(when(is_well_formed, transform(fields, _unquote))),
        )
        .withColumn("_values", values)
        .withColumn("status", status)
        .withColumn("_values", when(col("status") == OK, col("_values")))
        .select(
            "file_id",
            "file_name",
            "uploaded_at",
            "line_no",
            "line",
            "status",
            "_values.*",
        )
    )


def _line_pattern() -> str:
    fields = (
        (
            f'(?:{_TYPE_PATTERNS[dtype]}|"(?:{_TYPE_PATTERNS[dtype]})?")?'
            if dtype in _TYPE_PATTERNS
            else _FIELD_PATTERN
        )
        for dtype in schemas.HISTORY_DAY.values()
    )
    return rf"\A{','.join(fields)}\z"


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return null_if_empty(when(field.startswith('"'), unquoted).otherwise(field))


def _cast_field(text: Column, kind: str) -> Column:
    return finite(text.try_cast(kind)) if kind == "double" else text.try_cast(kind)

"""Readers and writers for the lake's CSV dialect: UTF-8 with a header row and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    element_at,
    explode,
    floor,
    lag,
    lead,
    left,
    length,
    lit,
    min_by,
    nullif,
    raise_error,
    regexp_count,
    row_number,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cartilha.functions.records import csv_cells
from cartilha.operators.frames import with_columns_once, union_with_label
from cartilha.operators.joins import LookupTable, join_lookup
from cartilha.sources.lines import block_start, with_line_numbers
from cartilha.sources.storage import materialize, materialize_with_metrics

# Spark's defaults escape quotes with a backslash and trim values when writing.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep output files small enough for readers that cannot split multiline CSV files.
ROWS_PER_FILE = 2_000_000

# A quote that is not closed within this many lines is treated as unmatched.
MAX_LINES_PER_RECORD = 1_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV, overwriting ``path``. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, header=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def write_counted_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` with ``write_csv`` and return the row count, computed in the same pass."""
    observation = Observation()
    write_csv(df.observe(observation, count("*").alias("rows")), path)
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, preserving all values exactly."""
    # With the default nullValue (the empty string), "" would be read as null.
    options = {"header": True, "multiLine": True, "nullValue": "\0"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)


def require_columns(
    source: str, actual_columns: Sequence[str], required_columns: Sequence[str]
) -> None:
    if missing := sorted(set(required_columns) - set(actual_columns)):
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


class RawCsvRecords(NamedTuple):
    """Unparsed CSV records and their file headers.

    ``lines`` has ``source``, ``header_line`` and ``data_line`` for each record.
    ``headers`` has ``source`` and ``header_line`` for each file, including header-only files.
    """

    lines: DataFrame
    headers: DataFrame


def _strip_carriage_return(column_name: str) -> Column:
    line = col(column_name)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _find_multiline_spans(lines_df: DataFrame, unbalanced_df: DataFrame) -> DataFrame:
    """Find spans, from one line with unbalanced quotes to the next, that form a single valid record."""
    bucket = floor(col("line_no") / MAX_LINES_PER_RECORD)
    bucketed_df = unbalanced_df.select(
        "file", "line_no", explode(array(bucket, bucket - 1)).alias("stretch")
    )
    spans_df = (
        bucketed_df.withColumn(
            "last",
            lead("line_no").over(
                Window.partitionBy("file", "stretch").orderBy("line_no")
            ),
        )
        .filter(
            (col("stretch") == bucket)
            & (col("last") - col("line_no") < MAX_LINES_PER_RECORD)
        )
        .selectExpr(
            "file",
            "line_no AS first",
            "last",
            "explode(sequence(line_no, last)) AS line_no",
        )
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    )
    lines_by_span = join_lookup(
        lines_df, spans_df, ["file", "line_no"], "inner"
    ).groupBy("source", "header_line", "file", "first", "last")
    column_count = array_size(csv_cells(col("header_line")))
    candidates_df = lines_by_span.agg(record_text.alias("line"))
    valid_df = materialize(
        candidates_df.filter(
            array_size(csv_cells(_strip_carriage_return("line"))) == column_count
        )
    )

    # A line that ends one record cannot start another, so drop every second span in a chain of overlapping spans.
    chained_df = valid_df.join(
        valid_df.selectExpr("file", "last AS first"), ["file", "first"], "left_semi"
    )
    file_window = Window.partitionBy("file").orderBy("first")
    window_columns = {
        "place": row_number().over(file_window),
        "end": lag("last").over(file_window),
    }
    numbered_df = chained_df.select("file", "first", "last").withColumns(window_columns)
    chain_start = F.max(when(~col("end").eqNullSafe(col("first")), col("place"))).over(
        file_window
    )
    overlapping_df = numbered_df.withColumn("step", col("place") - chain_start).filter(
        "step % 2 = 0"
    )
    return valid_df.join(overlapping_df, ["file", "first"], "left_anti")


def read_records(spark: SparkSession, paths: Mapping[str, str]) -> RawCsvRecords:
    """Read unparsed CSV records. ``paths`` maps each source name to a file or a directory of part files.

    Files of any size are read line by line in parallel. Lines are concatenated only if they form one
    record with the same field count as the header, so an unmatched quote affects only its own line.
    """

    def read_lines(path: str) -> DataFrame:
        text_df = spark.read.text(path, lineSep="\n")
        return text_df.select(
            col("_metadata.file_path").alias("file"),
            block_start(),
            col("value").alias("line"),
        )

    lines_df = with_line_numbers(
        union_with_label(
            {source: read_lines(path) for source, path in paths.items()}, "source"
        ),
        "file",
    )
    is_header = col("line_no") == 0
    is_unbalanced = col("line").contains('"') & (
        regexp_count("line", lit('"')) % 2 == 1
    )
    header_or_unbalanced_df, (unbalanced_count,) = materialize_with_metrics(
        lines_df.filter(is_header | is_unbalanced), count_if(~is_header)
    )
    headers_df = header_or_unbalanced_df.filter(is_header).select(
        "source", "file", _strip_carriage_return("line").alias("header_line")
    )
    records_df = LookupTable(headers_df.drop("source"), ["file"]).join(
        lines_df.filter(~is_header)
    )
    if unbalanced_count:
        multiline_df = _find_multiline_spans(
            records_df, header_or_unbalanced_df.filter(~is_header)
        )
        span_lines_df = multiline_df.selectExpr(
            "file", "explode(sequence(first, last)) AS line_no"
        )
        single_line_df = join_lookup(
            records_df, span_lines_df, ["file", "line_no"], "left_anti"
        )
        records_df = single_line_df.unionByName(multiline_df, allowMissingColumns=True)
    records_df = records_df.select(
        "source", "header_line", _strip_carriage_return("line").alias("data_line")
    )
    return RawCsvRecords(records_df, headers_df.drop("file"))


def header_names() -> Column:
    """Parse ``header_line`` into an array of column names, which is empty if the header is malformed."""
    return coalesce(csv_cells(col("header_line")), array())


def require_headers(
    headers_df: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> None:
    """Raise ``ValueError`` if a source has no files or any of its files is missing a required column."""
    required_map = create_map(
        *(
            lit(item)
            for source, fields in required_columns.items()
            for item in (source, list(fields))
        )
    )
    present_df = headers_df.select(
        "source",
        array_intersect(required_map[col("source")], header_names()).alias("names"),
    )
    least_complete_headers = dict(
        present_df.groupBy("source").agg(min_by("names", size("names"))).collect()
    )
    for source, fields in required_columns.items():
        require_columns(source, least_complete_headers.get(source, ()), fields)


def read_columns(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read ``fields`` as string columns, matched by header name. A malformed record fails the read."""
    records = read_records(spark, {path: path})
    require_headers(records.headers, {path: fields})
    non_empty_df = records.lines.filter("data_line != ''")
    parsed_df = with_columns_once(
        non_empty_df, names=header_names(), cells=csv_cells(col("data_line"))
    )
    malformed_error = raise_error(
        lit(f"{path} holds a record that does not match its header")
    )
    cells = when(array_size("cells") == array_size("names"), col("cells")).otherwise(
        malformed_error
    )
    positions = (array_position("names", field).cast("int") for field in fields)
    values = (nullif(element_at(cells, position), lit("")) for position in positions)
    return parsed_df.select(*values).toDF(*fields)

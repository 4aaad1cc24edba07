"""Extraction of source tables into a CSV drop for ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartilha.bronze.drops import file_name
from cartilha.operators.ranking import sample_rows
from cartilha.schema import FIRST_YEAR, SNAPSHOTS, STUDENTS, raw_schema
from cartilha.session import map_concurrently
from cartilha.sources import storage
from cartilha.sources.csv_files import read_csv, require_columns, write_counted_csv
from cartilha.sources.dataset import Tables


def extract_tables(
    spark: SparkSession,
    source: Tables,
    destination: str,
    first_year: int = FIRST_YEAR,
    last_year: int = FIRST_YEAR + 1,
    student_limit: int = 0,
    *,
    names: tuple[str, ...] = tuple(SNAPSHOTS),
    mark_empty: bool = False,
) -> dict[str, int]:
    """Write the source fields for the given years to ``destination``, and return the row count per table.

    ``student_limit`` caps the number of student rows for test runs; 0 means no limit. Nulls and empty
    strings are both written as empty fields unless ``mark_empty`` is set, which quotes empty strings.
    All other values are written unchanged.
    """
    if first_year > last_year:
        raise ValueError(
            f"The first year, {first_year}, lies after the last, {last_year}"
        )
    if student_limit < 0:
        raise ValueError("The student limit cannot be negative")
    paths = {name: f"{destination}/{file_name(SNAPSHOTS[name])}" for name in names}
    if existing_paths := [
        path for path in paths.values() if storage.exists(spark, path)
    ]:
        raise FileExistsError(
            f"An extract replaces nothing, and {existing_paths[0]} exists"
        )

    def extract_table(name: str) -> int:
        spec, df = SNAPSHOTS[name], source.read(name)
        require_columns(name, df.columns, spec.fields)
        df = df.filter(col("ano").between(first_year, last_year)).select(*spec.fields)
        if spec is STUDENTS and student_limit:
            df = sample_rows(df, student_limit)
        return write_counted_csv(
            df if mark_empty else df.replace("", None), paths[name]
        )

    return map_concurrently(spark, extract_table, names)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spec = SNAPSHOTS[name]
    return read_csv(spark, f"{folder}/{file_name(spec)}", raw_schema(spec.fields))

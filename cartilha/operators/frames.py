"""General-purpose DataFrame and column helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, count, inline, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`{}`".format(name.replace("`", "``"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Return a generator column that explodes each input row into one row per record."""
    return inline(array(*records))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a projection copies the projected expression into the filter once per
    reference. Spark does not push a filter below the generator that produces the column.
    """
    return rows.select("*", explode_records([make_struct(**columns)]))


def ensure_parallelism(rows: DataFrame, unique_col: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless partitions already outnumber cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > num_cores
        else rows.repartition(num_cores, unique_col)
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def count_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count rows per key, treating null as a regular value in every key column."""
    return rows.groupBy(*key_cols).agg(count("*").alias("rows"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of job metadata as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return (
            spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in struct_type))
            .limit(0)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Builders for input rows, which are valid unless overridden. All values are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartilha.schema import (
    EVENT_FIELDS,
    INPUT_SCHEMAS,
    LEVEL_COLUMNS,
    PARTICIPATION,
    RATE,
    SNAPSHOTS,
    TARGET_COLUMNS,
)

START = datetime(2026, 3, 1, tzinfo=UTC)

_VALID_ROW = {
    "ano": 2025,
    "id_municipio": "0000001",
    "nome_municipio": "Vila Um",
    "sigla_uf": "AC",
    "nome_uf": "Acre",
    "regiao": "Norte",
    "id_escola": "school-1",
    "id_aluno": "student-1",
    "caderno": "C1",
    "serie": "2 ano",
    "rede": "Municipal",
    "presenca": "Presente",
    "preenchimento_caderno": "Preenchido",
    "alfabetizado": "Sim",
    "proficiencia": "750",
    "peso_aluno": "1",
    RATE: "60",
    "media_portugues": "745",
    "nivel_alfabetizacao": "3",
    PARTICIPATION: "90",
    **dict.fromkeys(LEVEL_COLUMNS, "10"),
    LEVEL_COLUMNS[4]: "20",
    **dict.fromkeys(TARGET_COLUMNS.values(), "70"),
    "_ingested_at": START,
    "_run_id": "run-1",
    "_source": "test",
}


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_row(**overrides: object) -> dict:
    """Build a row with the fields of every snapshot table and the directory table."""
    return _VALID_ROW | overrides


def make_event(event_id: str, **overrides: object) -> dict:
    envelope = {"event_id": event_id, "event_ts": START, "event_date": START.date()}
    return make_row(proficiencia=750.0, peso_aluno=1.0) | envelope | overrides


def payload(event_id: object = "e1", without: str = "", **overrides: object) -> str:
    base_event = make_event("") | {
        "event_id": event_id,
        "event_ts": START.isoformat(),
        "event_date": str(START.date()),
    }
    return json.dumps(
        {field: base_event[field] for field in EVENT_FIELDS if field != without}
        | overrides
    )


def make_message(
    message_id: int, text: str, batch_id: str = "b1", **overrides: object
) -> dict:
    timestamps = {"published_at": START, "received_at": timestamp_at(minutes=1)}
    return (
        {"message_id": message_id, "batch_id": batch_id, "payload": text}
        | timestamps
        | overrides
    )


def make_csv_line(run_id: str, table: str, **overrides: object) -> dict:
    fields = SNAPSHOTS[table].fields
    lines = {
        "header_line": ",".join(fields),
        "data_line": ",".join(str(_VALID_ROW[field]) for field in fields),
    }
    return (
        {
            "line_id": 0,
            "run_id": run_id,
            "delivered_at": START,
            "file_name": f"{table}.csv",
        }
        | lines
        | overrides
    )


def drop(run_id: str) -> list[dict]:
    """Build the lines of a complete CSV file drop, with one record per file."""
    return [make_csv_line(run_id, table) for table in SNAPSHOTS]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def add_file(folder: str | Path, name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new file, which a stream reads after the existing files."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so a running stream cannot read a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Any not supplied in ``tables`` are written empty."""
    for name in INPUT_SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def read_tables(folder: str | Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
        for name in INPUT_SCHEMAS
    }


def make_stub_table(folder: Path, name: str, size_bytes: int) -> str:
    """Create a zero-filled stub table of ``size_bytes`` bytes and return its folder. The file is not readable as Parquet."""
    with (folder / f"{name}.parquet").open("wb") as file:
        file.truncate(size_bytes)
    return str(folder)

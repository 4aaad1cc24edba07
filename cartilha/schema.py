"""Schemas of the assessment tables: their fields, keys and types in each layer."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Minimum score for a student to be classified as literate.
LITERACY_CUTOFF = 743.0

# Years that the programme covers. Targets start in its second year.
FIRST_YEAR = 2023
LAST_YEAR = 2030

# Column names as published in the assessment data.
TARGET_COLUMNS = {
    year: f"meta_alfabetizacao_{year}" for year in range(FIRST_YEAR + 1, LAST_YEAR + 1)
}
LEVEL_COLUMNS = tuple(f"proporcao_aluno_nivel_{level}" for level in range(9))
RATE = "taxa_alfabetizacao"
PARTICIPATION = "percentual_participacao"
LINEAGE_COLUMNS = ("_ingested_at", "_run_id", "_source")
# Map column that holds any source columns not declared in the table's schema.
EXTRA = "_extra"

# Fields that arrive as strings and are doubles from Silver onward.
NUMERIC_COLUMNS = (
    RATE,
    "media_portugues",
    *LEVEL_COLUMNS,
    *TARGET_COLUMNS.values(),
    PARTICIPATION,
    "proficiencia",
    "peso_aluno",
)

_RAW_TYPES = {
    "ano": IntegerType(),
    **dict.fromkeys(("event_date", "ingest_date", "cycle_date"), DateType()),
    **dict.fromkeys(("line_id", "message_id", "log_id", "site_id"), LongType()),
    **dict.fromkeys(("started_at", "ended_at"), TimestampType()),
    **dict.fromkeys(
        ("_ingested_at", "event_ts", "delivered_at", "published_at", "received_at"),
        TimestampType(),
    ),
}
_CLEAN_TYPES = {
    **_RAW_TYPES,
    **dict.fromkeys(NUMERIC_COLUMNS, DoubleType()),
    "nivel_alfabetizacao": IntegerType(),
}


def raw_schema(columns: Iterable[str]) -> StructType:
    """Build the raw schema for ``columns``, with measures as strings."""
    return StructType(
        [StructField(name, _RAW_TYPES.get(name, StringType())) for name in columns]
    )


def typed_schema(columns: Iterable[str]) -> StructType:
    """Build the typed schema for ``columns``, with measures as numeric types."""
    return StructType(
        [StructField(name, _CLEAN_TYPES.get(name, StringType())) for name in columns]
    )


@dataclass(frozen=True)
class SnapshotSpec:
    """Specification of a table that is delivered as a full snapshot on every load."""

    name: str
    fields: tuple[str, ...]
    key: tuple[str, ...]
    place: str | None
    long_name: str | None = None

    @property
    def names(self) -> tuple[str, ...]:
        """The names under which sources deliver the table."""
        return (self.name, self.long_name) if self.long_name else (self.name,)

    @property
    def taken_names(self) -> tuple[str, ...]:
        """Column names reserved in the daily history, which extra source columns cannot use."""
        return (*self.fields, *LINEAGE_COLUMNS, "ingest_date")

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(field for field in self.fields if field not in self.key)

    @property
    def numbers(self) -> tuple[str, ...]:
        return tuple(field for field in self.fields if field in NUMERIC_COLUMNS)

    @property
    def clustering(self) -> tuple[str, ...]:
        """The clustering columns, which queries usually filter on within a year."""
        return (self.place, "rede") if self.place else ("rede",)


def _result_table_spec(name: str, geo_col: str) -> SnapshotSpec:
    key = ("ano", geo_col, "serie", "rede")
    return SnapshotSpec(
        name, (*key, RATE, "media_portugues", *LEVEL_COLUMNS), key, geo_col
    )


def _targets(level: str, geo_col: str | None, *extra_cols: str) -> SnapshotSpec:
    key = ("ano", geo_col, "rede") if geo_col else ("ano", "rede")
    fields = (*key, RATE, *TARGET_COLUMNS.values(), *extra_cols, PARTICIPATION)
    return SnapshotSpec(
        f"meta_{level}", fields, key, geo_col, long_name=f"meta_alfabetizacao_{level}"
    )


STUDENTS = SnapshotSpec(
    "alunos",
    fields=(
        "ano",
        "id_municipio",
        "id_escola",
        "id_aluno",
        "caderno",
        "serie",
        "rede",
        "presenca",
        "preenchimento_caderno",
        "alfabetizado",
        "proficiencia",
        "peso_aluno",
    ),
    key=("ano", "id_aluno"),
    place="id_municipio",
)
RESULT_TABLES = (
    _result_table_spec("uf", "sigla_uf"),
    _result_table_spec("municipio", "id_municipio"),
)
TARGET_TABLES = (
    _targets("brasil", None),
    _targets("uf", "sigla_uf"),
    _targets("municipio", "id_municipio", "nivel_alfabetizacao"),
)
SNAPSHOTS = {spec.name: spec for spec in (*RESULT_TABLES, *TARGET_TABLES, STUDENTS)}

# The grain at which targets are set: year, municipality and school network.
NETWORK_YEAR_KEY = ("ano", "id_municipio", "rede")
# Identifies a yearly time series: municipality, grade and school network.
SERIES_KEY = ("id_municipio", "serie", "rede")
RESULT_KEY = ("ano", *SERIES_KEY)

DIRECTORY = "municipios_referencia"
EVENTS = "alunos_stream"
INBOX = "alunos_inbox"
CSV_LINES = "csv_lines"
STAGE_RUNS = "stage_runs"

DIRECTORY_FIELDS = ("id_municipio", "nome_municipio", "sigla_uf", "nome_uf", "regiao")
EVENT_FIELDS = (*STUDENTS.fields, "event_id", "event_ts", "event_date")
MESSAGE_FIELDS = ("message_id", "batch_id", "published_at", "received_at", "payload")

INPUT_SCHEMAS = {
    **{
        name: raw_schema((*spec.fields, *LINEAGE_COLUMNS))
        for name, spec in SNAPSHOTS.items()
    },
    DIRECTORY: raw_schema(DIRECTORY_FIELDS),
    EVENTS: typed_schema((*EVENT_FIELDS, *LINEAGE_COLUMNS)),
    INBOX: raw_schema(MESSAGE_FIELDS),
    CSV_LINES: raw_schema(
        ("line_id", "run_id", "delivered_at", "file_name", "header_line", "data_line")
    ),
    STAGE_RUNS: raw_schema(
        (
            "log_id",
            "site_id",
            "cycle_date",
            "stage",
            "task",
            "started_at",
            "ended_at",
            "outcome",
        )
    ),
}

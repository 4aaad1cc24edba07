"""A small assessment dataset that passes every check and covers every status. Its locations and figures are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

from cartilha.schema import DIRECTORY, DIRECTORY_FIELDS, RATE, SNAPSHOTS, TARGET_COLUMNS
from tests.support.rows import make_row

AGUADA = "1000001"
BREJO = "1000002"
CEDRO = "2000001"
DUNAS = "2000002"

PLACES = (
    (AGUADA, "Aguada Nova", "TO", "Tocantins", "Norte"),
    (BREJO, "Brejo Alto", "TO", "Tocantins", "Norte"),
    (CEDRO, "Cedro Velho", "SE", "Sergipe", "Nordeste"),
    (DUNAS, "Dunas", "SE", "Sergipe", "Nordeste"),
)

# Literacy rates by year. Aguada meets its first target exactly, and Brejo misses its own by exactly the margin.
RATES = {
    AGUADA: {2024: "60", 2025: "70.5"},
    BREJO: {2024: "47", 2025: "51.75"},
    CEDRO: {2024: "44", 2025: "39"},
    DUNAS: {2025: "81"},
    "TO": {2024: "55", 2025: "62"},
    "SE": {2024: "44", 2025: "58"},
    "country": {2024: "50", 2025: "60"},
}

# Targets for 2024 to 2030. Cedro's targets start a year late, and Dunas has none.
SAMPLE_TARGETS = {
    AGUADA: ("60", "64", "68", "71", "74", "77", "80"),
    BREJO: ("50", "55", "60", "65", "70", "75", "80"),
    CEDRO: (None, "40", "48", "56", "64", "72", "80"),
    "TO": ("56", "60", "63", "67", "72", "76", "80"),
    "SE": ("42.5", "50", "57", "63", "69", "75", "80"),
    "country": ("51", "57", "62", "67", "72", "76", "80"),
}

# Student scores and literacy labels by year and municipality. A null score means the student was absent.
SAMPLE_STUDENTS = {
    (2024, AGUADA): (("800", "Sim"), ("743", "Sim"), ("700", "Nao"), (None, "Nao")),
    (2025, AGUADA): (("760", "Sim"), ("790", "Sim")),
    (2025, BREJO): (
        ("742.5", "Nao"),
        ("650", "Nao"),
        ("755", "Sim"),
        ("690.5", "Nao"),
        (None, "Nao"),
    ),
    (2025, CEDRO): ((None, "Nao"),),
}

# Expected row counts per table for the sample.
BRONZE_ROW_COUNTS = {
    "uf": 4,
    "municipio": 7,
    "meta_brasil": 2,
    "meta_uf": 4,
    "meta_municipio": 6,
    "alunos": 12,
}
SILVER_ROW_COUNTS = BRONZE_ROW_COUNTS | {"dim_municipio": 4}
GOLD_ROW_COUNTS = {
    "indicador_municipio": 7,
    "meta_resultado_municipio": 21,
    "evolucao_municipio": 7,
    "resumo_uf": 4,
    "monitoramento_stream": 4,
}


def _make_yearly_rows(key_column: str, *locations: str) -> list[dict]:
    return [
        make_row(
            ano=year,
            **{key_column: location, RATE: rate},
            **dict(zip(TARGET_COLUMNS.values(), SAMPLE_TARGETS.get(location, ()))),
        )
        for location in locations
        for year, rate in RATES[location].items()
    ]


def sample_tables() -> dict[str, list[dict]]:
    students = [
        make_row(
            ano=year,
            id_municipio=municipality_id,
            id_aluno=f"{municipality_id}-{index}",
            proficiencia=score,
            alfabetizado=label,
        )
        | {"presenca": "Presente" if score else "Ausente"}
        for (year, municipality_id), results in SAMPLE_STUDENTS.items()
        for index, (score, label) in enumerate(results)
    ]
    return {
        "uf": _make_yearly_rows("sigla_uf", "TO", "SE"),
        "municipio": _make_yearly_rows("id_municipio", AGUADA, BREJO, CEDRO, DUNAS),
        "meta_brasil": _make_yearly_rows("sigla_uf", "country"),
        "meta_uf": _make_yearly_rows("sigla_uf", "TO", "SE"),
        "meta_municipio": _make_yearly_rows("id_municipio", AGUADA, BREJO, CEDRO),
        "alunos": students,
        DIRECTORY: [
            dict(zip(DIRECTORY_FIELDS, municipality, strict=True))
            for municipality in PLACES
        ],
    }


def write_drop(folder: Path, **overrides: list[dict]) -> str:
    """Write the sample as CSV files, using the long names for the literacy target tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (sample_tables() | overrides).items():
        table = SNAPSHOTS.get(name)
        stem, fields = (
            (table.names[-1], table.fields) if table else (DIRECTORY, DIRECTORY_FIELDS)
        )
        with open(folder / f"{stem}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                [fields, *([row[field] for field in fields] for row in rows)]
            )
    return str(folder)

"""Synthetic corrupt and edge-case rows to add to generated tables."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

from cartilha.gold.products import PRODUCTS
from cartilha.schema import (
    CSV_LINES,
    DIRECTORY,
    DIRECTORY_FIELDS,
    EVENTS,
    INBOX,
    RATE,
    SNAPSHOTS,
    STAGE_RUNS,
)
from tests.support.rows import (
    timestamp_at,
    make_csv_line,
    drop,
    make_event,
    make_message,
    payload,
    read_tables,
    make_row,
)

TEXTS = (
    "",
    " ",
    "\t",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    " x",
    "Água",
    "\U0001f600",
    "～",
)
NUMBERS = (
    "NaN",
    "-Infinity",
    "1e999",
    "0x1p3",
    "5d",
    "1_000",
    " 12,5\t",
    "+.5e2",
    "7.",
    "-0.1",
    "100.0001",
    "743",
    "",
)


def _make_snapshot_rows(fields: tuple[str, ...]) -> list[dict]:
    text_fields = ("rede", "id_aluno", "id_escola", "caderno")
    return [
        *(make_row(id_aluno=f"no-{field}") | {field: None} for field in fields),
        make_row(**dict.fromkeys(fields)),
        *(make_row(ano=2024, **dict.fromkeys(text_fields, text)) for text in TEXTS),
        *(make_row(ano=2024, id_municipio=text, id_aluno="tied") for text in TEXTS),
        *(
            make_row(
                **dict.fromkeys(
                    (RATE, "proficiencia", "nivel_alfabetizacao", "rede", "id_aluno"), n
                )
            )
            for n in NUMBERS
        ),
        *(make_row(ano=year) for year in (-(2**31), 2**31 - 1, 2029, 2030)),
        make_row(
            ano=2031,
            _ingested_at=timestamp_at(days=1, microseconds=-1),
            _run_id="a=b/c",
        ),
        *[make_row(_ingested_at=timestamp_at(days=1), _run_id="1e3")] * 3,
    ]


def _make_events() -> list[dict]:
    nullable_fields = (
        "id_escola",
        "caderno",
        "serie",
        "rede",
        "presenca",
        "alfabetizado",
        "proficiencia",
        "peso_aluno",
    )
    offsets = (0, 0, 30, 60.001, 200, 170)
    return [
        *(make_event("tied", **{field: None}) for field in nullable_fields),
        *(
            make_event(str(score), id_aluno=str(score), proficiencia=score)
            for score in (math.nan, math.inf, 0.0)
        ),
        *(
            make_event(
                f"sitting-{n}",
                id_escola=" paused ",
                event_ts=timestamp_at(minutes=offset),
            )
            for n, offset in enumerate(offsets)
        ),
        make_event("blank", id_aluno=" ", id_escola="", id_municipio=""),
        make_event(
            "far",
            id_aluno="far",
            event_date=date(9999, 12, 31),
            _ingested_at=timestamp_at(seconds=300),
        ),
        make_event("moved", id_escola="first", _ingested_at=timestamp_at(days=2)),
        make_event(
            "moved",
            id_escola="second",
            event_ts=timestamp_at(hours=5),
            _ingested_at=timestamp_at(days=90),
        ),
    ]


def _make_messages() -> list[dict]:
    payloads = [
        *("", " \t\r\n", "null", "7", "[]", "{}"),
        *(payload()[:-1] + suffix for suffix in ("}x", ",}", ', "ano": 1}')),
        *(payload(f"text-{n}", caderno=text) for n, text in enumerate(TEXTS)),
        *(payload("typed", ano=year) for year in (2025.0, "2025", True, 2**31, None)),
        *(
            payload("scored", proficiencia=score)
            for score in (math.nan, "750", [750], 10**40)
        ),
        *(payload(event_id) for event_id in ("again", "again", "Again", 5, "5", None)),
        *(
            payload("mended", without="caderno"),
            payload("mended", extra={"nested": [1]}),
            payload("moved", extra=1),
        ),
    ]
    timings = [
        {
            "published_at": timestamp_at(minutes=-7),
            "received_at": timestamp_at(days=1, minutes=2),
        },
        {"published_at": timestamp_at(hours=1)},
    ]
    return [
        *(make_message(-index, text) for index, text in enumerate(payloads)),
        *(
            make_message(-1000 - index, "", "only-blanks", **timing)
            for index, timing in enumerate(timings)
        ),
    ]


def _make_csv_lines() -> list[dict]:
    valid_line = make_csv_line("007", "alunos")
    other_fields = valid_line["data_line"].partition(",")[2]
    records = [
        *(
            f"{year},{other_fields}"
            for year in (" 2025.5", '""', '"2,5"', "3e9", '"2025', '20"25')
        ),
        "," * 11,
        "",
        other_fields,
    ]
    lines = [
        *drop("007"),
        *drop("unsafe\n"),
        *(valid_line | {"data_line": record} for record in records),
        valid_line
        | {
            "header_line": '"rede",' + valid_line["header_line"],
            "data_line": '"a ""b"", c\\",' + valid_line["data_line"],
        },
        make_csv_line("only-notes", "uf", file_name="notes.csv"),
        make_csv_line("misspelled", "uf", header_line="Ano, rede"),
    ]
    return [line | {"line_id": -index} for index, line in enumerate(lines)]


def _make_stage_runs() -> list[dict]:
    """Build runs for three sites: one finishes at exactly 06:00, one just after, and one has Bronze end after Silver starts."""
    epsilon = 1e-6
    hours_by_site = {
        -1: ((2, 3), (3, 4), (4, 6)),
        -2: ((2, 3), (3, 4), (4, 6 + epsilon)),
        -3: ((2, 3 + epsilon), (3, 4), (4, 5)),
    }
    return [
        {
            "log_id": 0,
            "site_id": site_id,
            "cycle_date": timestamp_at().date(),
            "stage": stage,
            "task": task,
            "outcome": "SUCCEEDED",
        }
        | {"started_at": timestamp_at(hours=start), "ended_at": timestamp_at(hours=end)}
        for site_id, intervals in hours_by_site.items()
        for stage, (start, end) in zip(
            ("bronze", "silver", "gold"), intervals, strict=True
        )
        for task in (PRODUCTS if stage == "gold" else SNAPSHOTS)
    ]


def with_edge_case_rows(folder: Path) -> dict[str, list[dict]]:
    """Return the tables in ``folder`` with edge-case rows appended to each."""
    edge_case_rows = {
        **{
            name: _make_snapshot_rows(table.fields) for name, table in SNAPSHOTS.items()
        },
        DIRECTORY: [
            *(make_row(**{field: None}) for field in DIRECTORY_FIELDS),
            *(make_row(id_municipio=text, nome_municipio=text) for text in TEXTS),
        ],
        EVENTS: _make_events(),
        INBOX: _make_messages(),
        CSV_LINES: _make_csv_lines(),
        STAGE_RUNS: _make_stage_runs(),
    }
    return {
        name: rows + edge_case_rows[name] for name, rows in read_tables(folder).items()
    }

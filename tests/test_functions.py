"""Tests for column expressions, using synthetic and deliberately malformed input."""

from __future__ import annotations

import csv
import itertools
import json
import math
from collections.abc import Callable
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array_size, avg, col, lit, map_keys

from cartilha.functions.cleaning import (
    integer,
    normalize_label,
    municipality_code,
    number,
)
from cartilha.functions.geography import REGIONS, region_of
from cartilha.functions.indicators import (
    STATUS_PENDING,
    STATUS_NO_TARGET,
    round_mean,
    target_status,
    two_decimals,
)
from cartilha.functions.instants import iso_date, rfc3339_instant, utc_date, utc_hour
from cartilha.functions.records import csv_cells, parse_json_object
from cartilha.operators.frames import create_local_df


@pytest.fixture
def check(spark) -> Callable[..., None]:
    def assert_results(
        function: Callable[[Column], Column], expected: dict, data_type: str = "string"
    ) -> None:
        input_df = create_local_df(
            spark, [(value,) for value in expected], f"value {data_type}"
        ).repartition(1)
        actual = (
            input_df.withColumn("result", function(col("value"))).toArrow().to_pylist()
        )
        assert {row["value"]: row["result"] for row in actual} == expected

    return assert_results


def _generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_number_parses_finite_decimals_with_dot_or_comma(check):
    valid = {
        " 12,5 ": 12.5,
        "1e3": 1000.0,
        "\t-.5\r\n": -0.5,
        "+7.": 7.0,
        "1e-999": 0.0,
    }
    invalid = (
        None,
        "",
        "NA",
        "57%",
        "1.234,56",
        "5d",
        "5f",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
        "1e999",
        "\x001",
        "١",
    )
    check(number, valid | dict.fromkeys(invalid))


def test_number_matches_python_on_all_short_strings(check):
    def parse_with_python(text: str) -> float | None:
        try:
            value = float(text.replace(",", "."))
        except ValueError:
            return None
        return value if math.isfinite(value) else None

    check(
        number,
        {text: parse_with_python(text) for text in _generate_all_strings("9.,-e d", 5)},
    )


def test_integers_round_half_away_from_zero(check):
    valid = {
        "2024.0": 2024,
        "2.5": 3,
        "-2.5": -3,
        " 1e3 ": 1000,
        "2147483647.4": 2**31 - 1,
    }
    check(
        integer,
        valid | dict.fromkeys((None, "x", "2,5", "2147483647.5", "1e999", "NaN")),
    )


def test_municipality_codes_have_seven_characters(check):
    check(
        municipality_code,
        {
            " 123 ": "0000123",
            "": "0000000",
            "12345678": "1234567",
            "12\t": "000012\t",
            None: None,
        },
    )


def test_normalize_label_accepts_column_specific_spellings(check):
    truthy = ("SIM", " sim ", "1", "True")
    falsy = (None, "", "nao", "Sim\t", "preenchido")
    check(
        lambda text: normalize_label(text, "alfabetizado"),
        dict.fromkeys((*truthy, "s"), "Sim") | dict.fromkeys(falsy, "Nao"),
    )
    check(
        lambda text: normalize_label(text, "presenca"),
        dict.fromkeys(truthy, "Presente") | dict.fromkeys((*falsy, "s"), "Ausente"),
    )


def test_every_state_has_one_region(check):
    region_by_state = {
        state: region for region, states in REGIONS.items() for state in states
    }
    assert len(region_by_state) == 27
    check(region_of, region_by_state | dict.fromkeys(("ZZ", None)))


def test_rounding_uses_binary_floating_point_value(check):
    check(
        two_decimals,
        {0.285: 0.28, 1.005: 1.0, 2.675: 2.68, -0.125: -0.13, None: None},
        "double",
    )


def test_round_mean_is_order_independent_at_rounding_midpoint(spark):
    permutations = enumerate(itertools.permutations((700.11, 752.37, 801.29, 755.09)))
    rows = [(ordering, score) for ordering, scores in permutations for score in scores]
    scores_df = create_local_df(spark, rows, "ordering int, x double").coalesce(1)
    assert {
        mean
        for _, mean in scores_df.groupBy("ordering")
        .agg(round_mean(avg(col("x"))))
        .collect()
    } == {752.22}


def test_target_status_boundary_values(check):
    status_by_rate = {
        60.0: "ATINGIDA",
        59.999: "ATENCAO",
        57.0: "ATENCAO",
        56.999: "CRITICO",
        None: "CRITICO",
    }
    check(
        lambda rate: target_status(rate, lit(60.0), STATUS_NO_TARGET),
        status_by_rate,
        "double",
    )
    check(
        lambda rate: target_status(rate, lit(None), STATUS_PENDING),
        {1.0: "CRITICO", None: STATUS_PENDING},
        "double",
    )
    check(
        lambda rate: target_status(rate, lit(None), STATUS_PENDING, STATUS_NO_TARGET),
        {1.0: STATUS_NO_TARGET, None: STATUS_PENDING},
        "double",
    )
    check(
        lambda rate: target_status(rate, lit(None), STATUS_NO_TARGET, STATUS_PENDING),
        {None: STATUS_NO_TARGET},
        "double",
    )


def test_timestamps_must_be_valid_and_include_utc_offset(check):
    valid = (
        "2024-02-29T23:59:59+23:59",
        "2026-01-01t00:00:00.5z",
        "1969-12-31T23:00:00.1234567-03:30",
    )
    valid += ("2024-02-29T23:59:59Z",)
    invalid = (
        "2026-02-29T00:00:00Z",
        "2026-01-01T24:00:00Z",
        "2026-01-01T00:00:00",
        "2026-01-01 00:00:00Z",
    )
    invalid += ("now", "", None)
    check(
        rfc3339_instant,
        {text: datetime.fromisoformat(text.upper()) for text in valid}
        | dict.fromkeys(invalid),
    )
    invalid_dates = ("2026-02-29", "2026-1-1", "2026-01-01\n", "2026")
    check(iso_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates))


def test_date_and_hour_truncation_use_utc(check):
    timestamps = [
        datetime(2026, 3, 1, 0, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    check(utc_date, {ts: ts.date() for ts in timestamps}, "timestamp")
    check(
        utc_hour,
        {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps},
        "timestamp",
    )


def test_csv_cells_match_python_on_all_short_lines(check):
    def parse_with_python(line: str) -> list[str] | None:
        cells = next(csv.reader([line])) or [""]
        quoting_variants = (
            ['"{}"'.format(cell.replace('"', '""')), *([] if '"' in cell else [cell])]
            for cell in cells
        )
        return (
            cells
            if line in map(",".join, itertools.product(*quoting_variants))
            else None
        )

    check(
        csv_cells,
        {line: parse_with_python(line) for line in _generate_all_strings('a,"\\', 6)},
    )


def test_csv_cells_support_long_values_and_quoted_newlines(check):
    check(
        csv_cells,
        {
            '"a\nb",c': ["a\nb", "c"],
            "a\nb,c": None,
            '"{}"'.format('x""' * 100_000): ['x"' * 100_000],
        },
    )


def test_parse_json_object_requires_single_strict_object(check):
    valid = {
        "{}": 0,
        ' {"a": null, "A": [1, {"b": 2}]}\n': 2,
        json.dumps({"a": "x" * 1_000_000}): 1,
    }
    invalid = (
        "",
        "null",
        "[{}]",
        '"{}"',
        "{},{}",
        "{} {}",
        "{}]",
        "{}x",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    )
    duplicate_key_or_malformed = ('{"a":1,"\\u0061":2}', '{"a":"\t"}', '{"a":"')
    check(
        lambda text: array_size(map_keys(parse_json_object(text))),
        valid | dict.fromkeys(invalid + duplicate_key_or_malformed),
    )

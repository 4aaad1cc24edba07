"""Parse and normalize raw strings into codes, numbers and labels."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    lpad,
    nanvl,
    replace,
    trim,
    upper,
    when,
)

from cartilha.schema import NUMERIC_COLUMNS

CODE_LENGTH = 7


class BinaryLabel(NamedTuple):
    yes: str
    no: str
    yes_spellings: tuple[str, ...]


# Binary student fields, with their two canonical labels and the raw spellings that map to yes.
LABELS = {
    "presenca": BinaryLabel("Presente", "Ausente", ("presente", "sim", "1", "true")),
    "preenchimento_caderno": BinaryLabel(
        "Preenchido", "Nao preenchido", ("preenchido", "sim", "1", "true")
    ),
    "alfabetizado": BinaryLabel("Sim", "Nao", ("sim", "s", "1", "true")),
}


def _decimal_pattern(separators: str) -> str:
    # A plain cast would also accept '5d' and hexadecimal floats, and incurs an exception per invalid value.
    return rf"\A\s*+[+-]?+(?:\d++[{separators}]?+\d*+|[{separators}]\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # x - x is 0 for a finite x and NaN otherwise. Unlike a CASE, this lets Spark evaluate x only once.
    return nanvl(value + (value - value), lit(None))


def number(text: Column) -> Column:
    """Parse a finite double with a dot or comma as the decimal separator; return null if invalid."""
    normalized = when(
        text.rlike(_decimal_pattern(".,")), replace(text, lit(","), lit("."))
    )
    return finite_or_null(normalized.try_cast("double"))


def integer(text: Column) -> Column:
    """Parse a dot-decimal number and round half away from zero; return null if invalid or on 32-bit overflow."""
    return F.round(
        when(text.rlike(_decimal_pattern(".")), text).try_cast("double")
    ).try_cast("int")


def municipality_code(text: Column) -> Column:
    """Left-pad the code to seven characters, restoring leading zeros dropped by spreadsheets."""
    return lpad(trim(text), CODE_LENGTH, "0")


def state_code(text: Column) -> Column:
    return upper(trim(text))


def normalize_label(text: Column, field: str) -> Column:
    """Map a yes/no field to its canonical label. Nulls and unknown spellings map to no."""
    yes_label, no_label, yes_spellings = LABELS[field]
    return when(lower(trim(text)).isin(*yes_spellings), yes_label).otherwise(no_label)


def is_blank(value: Column) -> Column:
    """True if the value is null, empty or contains only spaces."""
    return value.isNull() | (trim(value.cast("string")) == "")


_FIELD_PARSERS = {
    "ano": lambda year: year,
    "id_municipio": municipality_code,
    "sigla_uf": state_code,
    "nivel_alfabetizacao": integer,
    **dict.fromkeys(NUMERIC_COLUMNS, number),
}


@cache
def cleaned(field: str) -> Column:
    """Return the Bronze-to-Silver cleaning expression for a field. The same rule applies in every table."""
    raw_col = col(field)
    cleaned_col = (
        normalize_label(raw_col, field)
        if field in LABELS
        else _FIELD_PARSERS.get(field, trim)(raw_col)
    )
    return cleaned_col.alias(field)

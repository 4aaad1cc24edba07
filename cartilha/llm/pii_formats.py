"""PII format definitions: how to detect and validate each format, encode it as digits and rebuild it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    concat,
    conv,
    date_add,
    datediff,
    floor,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    try_to_date,
    when,
)

from cartilha.llm.columns import let, replace_matches, total


@dataclass(frozen=True)
class PiiFormat:
    """Detection, validation and encoding rules for one PII format.

    ``valid`` may assume the value matches ``pattern``. ``rebuilt`` takes the original value and its new ``digits``.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    rebuilt: Callable[[Column, Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _numeric_format(
    kind: str,
    pattern: str,
    valid: Callable[[Column], Column] | None = None,
    kept: Callable[[Column], Column] = lambda _: lit(0),
    n_checks: int = 0,
    with_checks: Callable[[Column, Column], Column] = lambda _, body: body,
) -> PiiFormat:
    """Build a fixed-layout decimal format that preserves the first ``kept`` digits and recomputes the last ``n_checks``."""

    def extract_payload(value: Column) -> Column:
        return let(
            _extract_digits(value),
            lambda digit_array: F.slice(
                digit_array, kept(value) + 1, size(digit_array) - kept(value) - n_checks
            ),
        )

    def rebuild(value: Column, new: Column) -> Column:
        body = concat(F.slice(_extract_digits(value), 1, kept(value)), new)
        return replace_matches(value, "[0-9]", with_checks(value, body))

    def has_valid_checksum(value: Column) -> Column:
        return rebuild(value, extract_payload(value)) == value

    def get_radices(value: Column) -> Column:
        return array_repeat(lit(10), F.length(value))

    return PiiFormat(
        kind,
        pattern,
        valid or has_valid_checksum,
        extract_payload,
        get_radices,
        rebuild,
    )


def _append_check_digit(
    body: Column, checksum_fn: Callable[[Column], Column]
) -> Column:
    return let(
        body,
        lambda digit_array: array_append(
            digit_array, checksum_fn(reverse(digit_array)).cast("int")
        ),
    )


def _luhn_check_digit(backwards: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    return pmod(
        -total(
            transform(
                backwards,
                lambda d, index: when(index % 2 == 0, doubled[d]).otherwise(d),
            )
        ),
        10,
    )


def _mod11_check_digit(backwards: Column) -> Column:
    return (
        total(transform(backwards, lambda digit, index: digit * (index + 2)))
        * 10
        % 11
        % 10
    )


def _set_iban_check_digits(value: Column, body: Column) -> Column:
    """Set the two check digits so that the IBAN, rotated left by four characters, equals 1 modulo 97."""

    def apply_checksum(digit_array: Column) -> Column:
        rotated = regexp_replace(
            replace(replace_matches(value, "[0-9]", digit_array), lit(" ")),
            "^(..)..(.*)$",
            "$2$1",
        )
        numbers = transform(
            split(rotated, ""), lambda char: conv(char, 36, 10).cast("int")
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return concat(
            _extract_digits(lpad((98 - remainder * 100 % 97).cast("string"), 2, "0")),
            F.slice(digit_array, 3, size(digit_array)),
        )

    return let(body, apply_checksum)


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT",
    28: "HU|PL",
    29: "BR",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Dates are permuted among the 17 * 4,297 days of the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


def _date_format(date_format: str, pattern: str) -> PiiFormat:
    def encode_date(value: Column) -> Column:
        days = datediff(try_to_date(value, date_format), lit(_FIRST_DAY))
        return array(floor(days / _DAY_RADICES[1]).cast("int"), days % _DAY_RADICES[1])

    def rebuild(_: Column, new: Column) -> Column:
        return F.date_format(
            date_add(lit(_FIRST_DAY), new[0] * _DAY_RADICES[1] + new[1]), date_format
        )

    def is_valid_date(value: Column) -> Column:
        return try_to_date(value, date_format).isNotNull()

    return PiiFormat(
        "date",
        pattern,
        is_valid_date,
        encode_date,
        lambda _: lit(_DAY_RADICES),
        rebuild,
    )


def _parse_octets(value: Column) -> Column:
    return split(value, r"\.").cast("array<int>")


def _letters_in_range(first: str, last: str) -> str:
    return "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))


# Each email character is permuted within its own alphabet. A letter has the same index in upper and lower case.
_EMAIL_ALPHABETS = [
    digits,
    ascii_lowercase,
    ascii_uppercase,
    *(_letters_in_range(first, last) for first, last in ("àþ", "ÀÞ", "ая", "АЯ")),
]
_EMAIL_CHAR_PATTERN = rf"[{''.join(_EMAIL_ALPHABETS)}](?!\p{{L}}{{0,24}}$)"


def _map_email_chars(
    value: Column, map_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``map_fn(char, alphabet, index)`` to each permutable character before the top-level domain."""

    def map_char(char: Column, index: Column) -> Column:
        return map_fn(
            char,
            F.filter(lit(_EMAIL_ALPHABETS), lambda alphabet: alphabet.contains(char))[
                0
            ],
            index,
        )

    return transform(regexp_extract_all(value, lit(_EMAIL_CHAR_PATTERN), 0), map_char)


def _rebuild_email(value: Column, new: Column) -> Column:
    new_chars = _map_email_chars(
        value, lambda _, alphabet, index: substr(alphabet, new[index] + 1, lit(1))
    )
    return replace_matches(value, _EMAIL_CHAR_PATTERN, new_chars)


def _always_valid(_: Column) -> Column:
    return lit(True)


# If several formats match a value, the first takes precedence: 03/04/2020 is parsed as 3 April.
FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _always_valid,
        lambda value: _map_email_chars(
            value, lambda char, alphabet, _: position(char, alphabet) - 1
        ),
        lambda value: _map_email_chars(
            value, lambda _, alphabet, __: F.length(alphabet)
        ),
        _rebuild_email,
    ),
    _numeric_format(
        "iban", _IBAN_PATTERN, kept=lambda _: lit(2), with_checks=_set_iban_check_digits
    ),
    _numeric_format(
        "card",
        r"(?<!\d[.,])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        kept=lambda _: lit(1),
        n_checks=1,
        with_checks=lambda _, body: _append_check_digit(body, _luhn_check_digit),
    ),
    _numeric_format(
        "cpf",
        r"\d{3}\.\d{3}\.\d{3}-\d\d",
        n_checks=2,
        with_checks=lambda _, body: _append_check_digit(
            _append_check_digit(body, _mod11_check_digit), _mod11_check_digit
        ),
    ),
    _numeric_format(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    _numeric_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        r"|\+[2-9]\d(?:[ -]?(?:\(\d{1,3}\) ?)?\d){6,12}",
        valid=lambda value: size(_extract_digits(value)) <= 15,
        kept=lambda value: when(value.startswith("+1"), 1)
        .when(value.startswith("+"), 2)
        .otherwise(0),
    ),
    PiiFormat(
        "ipv4",
        r"(?<!\d\.)(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}(?!\.\d)",
        lambda value: array_max(_parse_octets(value)) < 256,
        _parse_octets,
        lambda _: lit([256] * 4),
        lambda _, new: array_join(new.cast("array<string>"), "."),
    ),
    _date_format("yyyy-MM-dd", rf"{_YEAR_PATTERN}-\d\d-\d\d"),
    _date_format("dd/MM/yyyy", rf"\d\d/\d\d/{_YEAR_PATTERN}"),
    _date_format("MM/dd/yyyy", rf"\d\d/\d\d/{_YEAR_PATTERN}"),
    _date_format("dd.MM.yyyy", rf"\d\d\.\d\d\.{_YEAR_PATTERN}"),
    _date_format("d MMMM yyyy", rf"[1-9]\d? {_MONTH_PATTERN} {_YEAR_PATTERN}"),
    _date_format("MMMM d, yyyy", rf"{_MONTH_PATTERN} [1-9]\d?, {_YEAR_PATTERN}"),
)

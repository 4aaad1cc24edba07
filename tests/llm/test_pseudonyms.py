"""Test PII pseudonymisation. All values are synthetic or published test numbers."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from cartilha.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.support import documents, has_python_operator
from tests.support.spark import plan_of, values

KEY = "a key for the tests"


def _digits(value):
    return [int(character) for character in value if character.isdigit()]


def _is_card(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(_digits(value)[::-1])
        )
        % 10
        == 0
    )


def _is_iban(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_cpf(value):
    digits = _digits(value)
    weighted_sums = [
        sum(digit * (n + 1 - i) for i, digit in enumerate(digits[:n])) for n in (9, 10)
    ]
    return [total * 10 % 11 % 10 for total in weighted_sums] == digits[9:]


# Values whose pseudonyms preserve the exact format, mapped to (PII type, validator).
FORMATTED_PII = {
    "4111 1111 1111 1111": ("card", _is_card),
    "4111111111111111": ("card", _is_card),
    "3782-822463-10005": ("card", _is_card),
    "GB82 WEST 1234 5698 7654 32": ("iban", _is_iban),
    "DE89370400440532013000": ("iban", _is_iban),
    "529.982.247-25": ("cpf", _is_cpf),
    "123-45-6789": (
        "ssn",
        lambda value: not re.search("^(000|666|9)|-00-|-0000", value),
    ),
    "+1 (202) 555-0143": ("phone", lambda value: value.startswith("+1")),
    "202-555-0143": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44")),
    "José.Doe+7@mail.example.org": (
        "email",
        lambda value: value.endswith(".org") and value[0].isupper(),
    ),
    "2024-02-29": ("date", date.fromisoformat),
    "29.02.2024": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "12/25/1999": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
}
OTHER_PII = {
    "192.0.2.7": ("ipv4", IPv4Address),
    "March 5, 1990": ("date", lambda value: datetime.strptime(value, "%B %d, %Y")),
}
INVALID_PII = "4111 1111 1111 1112, DE00370400440532013000, 529.982.247-26, 666-45-6789, 2023-02-29, 192.0.2.256, 1.2.3.4.5"


def _collect_texts(df):
    return [text for _, text in values(df, "doc_id", "text")]


def _format_mask(value):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", value))


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    cases = FORMATTED_PII | OTHER_PII
    result_df = pseudonymise(
        documents(spark, [f"\U0001f642 ({value}), {value}." for value in cases]), KEY
    )
    pseudonyms = {}
    for (value, (kind, is_valid)), (_, text, pii) in zip(
        cases.items(), values(result_df, "doc_id", "text", "pii")
    ):
        pseudonym = pseudonyms[value] = pii[0]["value"]
        assert (text, pii) == (
            f"\U0001f642 ({pseudonym}), {pseudonym}.",
            [{"kind": kind, "value": pseudonym}] * 2,
        )
        assert (
            pseudonym != value
            and is_valid(pseudonym)
            and (value in OTHER_PII or _format_mask(pseudonym) == _format_mask(value))
        )
    assert _digits(pseudonyms["4111 1111 1111 1111"]) == _digits(
        pseudonyms["4111111111111111"]
    )
    assert _digits(pseudonyms["+1 (202) 555-0143"])[1:] == _digits(
        pseudonyms["202-555-0143"]
    )
    assert (
        pseudonyms["2024-02-29"].split("-") == pseudonyms["29.02.2024"].split(".")[::-1]
    )
    assert (
        not has_python_operator(plan := plan_of(result_df)) and "Exchange" not in plan
    )


def test_depseudonymise_restores_texts_only_with_correct_key(spark):
    days = [date(1999, 1, 1) + timedelta(n) for n in range(365)]
    texts = [
        *FORMATTED_PII,
        *OTHER_PII,
        *(f"{day:%m/%d/%Y}" for day in days),
        *(f"665-{n:02d}-0001" for n in range(1, 100)),
    ]
    pseudonyms = _collect_texts(pseudonymise(documents(spark, texts), KEY))
    assert len(set(pseudonyms)) == len(set(texts))
    assert _collect_texts(depseudonymise(documents(spark, pseudonyms), KEY)) == texts
    assert not set(
        _collect_texts(depseudonymise(documents(spark, pseudonyms[:10]), "another key"))
    ) & set(texts)


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark):
    long_text = "word " * 300_000 + "7" * 100_000 + " " + "a" * 100_000
    docs_df = documents(
        spark,
        [None, "", INVALID_PII, f"{long_text} 192.0.2.7"],
        rows=[(None, "version 2.0")] * 2,
    )
    result_df = pseudonymise(docs_df, KEY)
    *unchanged_texts, last_text = _collect_texts(result_df)
    assert (
        unchanged_texts == ["version 2.0"] * 2 + [None, "", INVALID_PII]
        and result_df.columns == docs_df.columns
    )
    assert last_text.startswith(long_text) and not last_text.endswith("192.0.2.7")
    assert pseudonymise(documents(spark), KEY).collect() == []


def test_replaces_only_selected_pii_types_and_requires_key(spark):
    docs_df = documents(spark, ["2024-02-29 192.0.2.7"])
    day, ip_address = _collect_texts(pseudonymise(docs_df, KEY, ["ipv4"]))[0].split()
    assert day == "2024-02-29" and ip_address != "192.0.2.7"
    with pytest.raises(ValueError):
        pseudonymise(docs_df, "")

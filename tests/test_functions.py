"""Test column expressions on edge cases. All text and tax IDs are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from duebook import Markers
from duebook.functions.dates import parse_day_first
from duebook.functions.descriptions import (
    accrual_text,
    days_past_due,
    due_text,
    extract_line_tags,
    title_code,
    parse_integer,
)
from duebook.functions.documents import document_type, validate_document_number
from duebook.functions.money import apply_rate, prorate
from duebook.functions.phases import parse_label_rate, phase_label
from duebook.plans.monthly.invoices import repair_dates

STRICT_MARKERS = Markers()


@pytest.fixture
def check(spark):
    """Assert that an expression over the column `value` maps each input to its expected output."""

    def assert_outputs(expression, cases: dict, dtype: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {dtype}"
        )
        assert dict(input_df.select("value", expression).collect()) == cases

    return assert_outputs


def test_title_code(check):
    cases = {
        "Bill\nNN: 12 \nDPD: 3": "12",
        "Titulo:7": "7",
        "Titulo: 7\nNN: 8": "8",
        "NN: 1\nNN: 2": "1",
        "NN:\nTitulo: 7": "",
        "NN:5\r\n": "5\r",
        "NN:\t5 | DPD: 1": "\t5 | DPD: 1",
        "nn: 5": None,
        None: None,
    }
    check(title_code("value", STRICT_MARKERS), cases)


def test_finds_marker_at_end_of_long_text(check):
    check(days_past_due("value", STRICT_MARKERS), {"ç" * 100_000 + "DPD: 8": 8})


def test_date_field_ends_at_line_break_or_fifty_characters(check):
    cases = {
        "Vencimento: 01.02.2023 \r\nDPD: 1": "01.02.2023",
        "Vencimento:" + "😀" * 60: "😀" * 50,
        "Vencimento:" + " " * 48 + "01.02.2023": "01",
        "Vencimento:\n01.02.2023": "",
        "Competencia: 01.02.2023": None,
    }
    check(due_text("value", STRICT_MARKERS), cases)


def test_days_past_due(check):
    cases = {
        "DPD:  -12x": -12,
        "DPD: 007 dias": 7,
        "DPD: 1 2": 1,
        "DPD:" + " " * 18 + "1234": 12,
        "DPD: 2147483647": 2147483647,
        "DPD: 2147483648": None,
        "DPD: 5-3": None,
        "DPD: +5": None,
        "DPD: -": None,
        "DPD: \n5": None,
        "NN:12345": None,
    }
    check(days_past_due("value", STRICT_MARKERS), cases)


def test_markers_can_ignore_case(check):
    check(
        title_code("value", Markers(ignore_case=True)),
        {"nn: a": "a", "TITULO: B": "B", "Título: c": None},
    )


def test_unmarked_field_can_be_read_by_position(check):
    lenient = Markers(read_unmarked=True)
    check(
        days_past_due("value", lenient),
        {"NN:12345\nmore": 12345, "NN:1\nDPD: 2": 2, "NN": None, None: None},
    )
    check(
        accrual_text("value", lenient),
        {"Competencia 01.02.2023\nmore": "01.02.2023", "short": ""},
    )
    check(due_text("value", lenient), {"Competencia 01.02.2023\nmore": "a 01.02.2023"})


def test_parse_integer(check):
    cases = {
        " 12 ": 12,
        "+7": 7,
        "-0": 0,
        "12.0": None,
        "\t9": None,
        "9\n": None,
        "٣": None,
        "": None,
        "9" * 11: None,
    }
    check(parse_integer("value"), cases)


def test_extract_line_tags(check):
    check(
        extract_line_tags("value"),
        {" a b :1:2\r\nplain\n: x\n\tc:": ["a b", "", "", "\tc"], "": [], None: None},
    )


def test_parses_only_complete_valid_dates(check):
    cases = {
        "1.2.2026": date(2026, 2, 1),
        "29.02.2024": date(2024, 2, 29),
        "10.10.1582": date(1582, 10, 10),
    }
    invalid = [
        "29.02.2026",
        "25.13.2026",
        "01.01.0000",
        "01/02/2026",
        "01.02.26",
        "01.02.2026 x",
        "01.02.2026\n",
        "..",
        "",
    ]
    check(parse_day_first("value"), cases | dict.fromkeys([*invalid, None]))


def test_due_date_repair(spark):
    cases = {
        ("03.07.2023", "01.07.2023"): (date(2023, 7, 3), "as_written"),
        ("07.03.2023", "01.07.2023"): (date(2023, 7, 3), "swapped"),
        ("07/03/2023 boleto", "01.07.2023"): (date(2023, 7, 3), "swapped"),
        ("10.08.2023", "01.07.2023"): (date(2023, 10, 8), "swapped"),
        ("25.08.2023", "01.07.2023"): (date(2023, 1, 7), "from_accrual"),
        (None, "01.07.2023"): (date(2023, 1, 7), "from_accrual"),
        ("07.03.2023", None): (date(2023, 3, 7), "as_written"),
        ("07.03.2023", ""): (date(2023, 7, 3), "swapped"),
        (None, "15.07.2023"): (None, "none"),
        (None, None): (None, "none"),
    }
    repaired_df = repair_dates(
        spark.createDataFrame(
            list(cases), "vencimento_raw string, competencia_raw string"
        )
    )
    assert {
        row[:2]: (row.vencimento_description, row.due_outcome)
        for row in repaired_df.collect()
    } == cases


def test_document_type_and_validation(check):
    company = "12.345.678/0001-00"
    person = " 123.456.789-00 "
    check(
        document_type("value"),
        {
            company: "CNPJ",
            person: "CPF",
            "12345678900\t": "CNPJ",
            "": "CPF",
            None: "CPF",
        },
    )
    statuses = {
        company: "ok",
        person: "ok",
        " .-": "missing",
        "none": "not_digits",
        "12": "bad_length",
    }
    check(
        validate_document_number("value"),
        statuses | {"111.111.111-11": "placeholder", None: "missing"},
    )


def test_phase_labels_and_rates(check):
    first = "A - 1 A 30 | 6%"
    second = "B - 31 A 60 | 11%"
    last = "O - 1801 A 99999 | 40%"
    labels_by_dpd = {
        None: "",
        -1: "",
        0: "",
        1: first,
        30: first,
        31: second,
        1801: last,
        99999: last,
        100000: "",
    }
    check(phase_label("value"), labels_by_dpd, "int")
    check(
        parse_label_rate("value"),
        {first: Decimal("0.06"), last: Decimal("0.4"), "": None},
    )


def test_shares_and_commissions_match_exact_arithmetic(spark):
    def round_to_cents(exact: Fraction) -> Decimal:
        cents = int(abs(exact) * 100 + Fraction(1, 2))
        return Decimal(cents if exact >= 0 else -cents) / 100

    rng = Random(1)
    # The third case is just below half a cent, so a quotient with six decimal places would wrongly round up.
    cents = [
        (1, 1, 2),
        (-1, 1, 2),
        (1, 49_999_999, 100_000_000),
        (10010, 1, 3),
        (0, 5, 5),
    ]
    cents += [(10**18 - 1, 2 * 10**18 - 2, 10**20)]
    cents += [
        (rng.randint(-9999, 9999), part, part + rng.randrange(9))
        for part in range(1, 300)
    ]
    rows = [
        (*(Decimal(value) / 100 for value in row), Decimal("0.125")) for row in cents
    ]
    amounts_df = spark.createDataFrame(
        rows,
        "paid decimal(18,2), part decimal(28,2), whole decimal(38,2), r decimal(9,4)",
    )
    shares_df = amounts_df.withColumn("share", prorate("paid", "part", "whole"))
    for paid, part, whole, rate, share, commission in shares_df.select(
        "*", apply_rate("share", "r")
    ).collect():
        assert share == round_to_cents(
            Fraction(paid) * Fraction(part) / Fraction(whole)
        )
        assert commission == round_to_cents(Fraction(share) * Fraction(rate))

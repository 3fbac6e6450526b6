"""Generate small source tables with a high density of edge cases.

All values are synthetic, including the tax numbers and the deliberately corrupted strings.
They are drawn from small pools, so ties, duplicates and equal amounts are common. Keys are skewed:
case 1 has over a third of the invoices, payments and promises, case 2 of the attributes, debtor 1 of
the cases, and invoice 1 of the balance changes.
"""

from __future__ import annotations

from datetime import date, datetime, time
from decimal import Decimal
from random import Random

from tests.support import january

NUM_CASES = 40
CLIENTS = [516, 516, 516, 7, 8, None]
AMOUNTS = [
    *map(
        Decimal,
        "100 100 100 50 50 33.33 0.01 0.05 250.10 0 -50 -100 999999999999.99".split(),
    ),
    None,
]
DAYS = [
    *map(
        january,
        (-400, -61, -31, -30, -3, 0, 1, 8, 9, 10, 10, 10, 11, 12, 15, 31, 32, 40),
    ),
    None,
]
TITLES = [
    "1",
    "1",
    "2",
    "3",
    " 3 ",
    "3\t",
    "a",
    "A",
    "é😀",
    "x,y",
    '"q"',
    "NN:4",
    "",
    " ",
]
DATE_TEXTS = [
    *(
        "01.07.2023",
        "01.12.2023",
        "03.07.2023",
        "07.03.2023",
        "10.08.2023",
        "25.08.2023",
        "05.01.2024",
        "01.01.2024",
    ),
    *(
        "1.7.2023",
        "01/07/2023",
        "12/01/2023",
        "01.07.23",
        "31.02.2023",
        "29.02.2024",
        "07.25.2023",
        "00.00.0000",
    ),
    *(
        "01.01.0001",
        "10.10.1582",
        "31.12.9999",
        "07.03.2023 boleto",
        "٠١.٠٧.٢٠٢٣",
        "\t01.07.2023",
        "😀" * 60,
        "",
    ),
]
NUMBER_TEXTS = [
    *(
        "0",
        "5",
        "45",
        "45",
        "400",
        "-12",
        "+7",
        "007",
        "12 dias",
        "5-3",
        "-",
        "--4",
        "1.5",
        "",
        "n/a",
        "\t9",
        "٣",
    ),
    *("2147483647", "2147483648", "-2147483648", " " * 18 + "1234"),
]
TAX_NUMBERS = [
    *(
        "123.456.789-00",
        "12345678900",
        " 123.456.789-00 ",
        "12.345.678/0001-00",
        "12345678000100",
    ),
    *("123.456.789-00\u00a0", "000.000.000-00", "3456789", "isento", "", None),
]
# (lower bound, upper bound, rate), covering a gap, an overlap, a duplicate, nulls and reversed bounds.
BANDS = [
    *(
        (-30, 0, "0.01"),
        (1, 30, "0.06"),
        (31, 60, "0.11"),
        (45, 200, "0.125"),
        (45, 200, "0.125"),
    ),
    *(
        (205, 400, "0.3333"),
        (401, 800, None),
        (801, 2147483647, "0.4"),
        (900, None, "0.5"),
        (60, 31, "0.9"),
    ),
]
VALIDITY_PERIODS = [
    (date(2022, 1, 1), date(2023, 12, 31)),
    (date(2024, 1, 10), date(2024, 12, 31)),
    (date(2025, 1, 1), date(2025, 12, 31)),
    (date(2024, 1, 1), None),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def sample_case_id(hot_key: int = 1) -> int | None:
        return (
            hot_key
            if rng.random() < 0.4
            else choice([*range(3, NUM_CASES + 3), 1, None])
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def make_case(case_id: int) -> dict:
        return {
            "case_id": case_id,
            "client_id": 516 if case_id <= 2 else choice(CLIENTS),
            "ref_number": choice([f"R{case_id}", None]),
            "client_ref_number": choice(
                [f"C{rng.randrange(30)}", f"C{case_id}", "c1", "", None]
            ),
            "case_statute_id": choice([1, 2, None]),
            "debtor_id": 1 if rng.random() < 0.4 else choice([*range(2, 24), None]),
        }

    def make_invoice(invoice_id: int) -> dict:
        day = choice(DAYS)
        return {
            "invoice_id": invoice_id,
            "case_id": 2 if invoice_id % 100 == 0 else sample_case_id(),
            "invoice_number": choice(
                [str(rng.randrange(30)), "F1", "f1", "\uffff", "😀", "", None]
            ),
            "update_date": day and datetime.combine(day, time(23, 59)),
            "original_capital": choice(AMOUNTS),
            "actual_capital": choice([Decimal(0), choice(AMOUNTS)]),
            "description": generate_edge_case_description(rng),
        }

    def make_attribute() -> dict:
        type_id = choice([560, 560, 112, None])
        value = choice([*NUMBER_TEXTS, None])
        return {
            "case_id": sample_case_id(hot_key=2),
            "case_attribute_type_id": type_id,
            "case_attribute_value": value,
        }

    def make_payment() -> dict:
        return {
            "payment_id": rng.randrange(-20, 900),
            "case_id": sample_case_id(),
            "payment_date": choice(DAYS),
            "payed_capital": choice(AMOUNTS),
            "payment_insert_date": choice(DAYS),
            "payment_insert_time": choice(["09:00:00", "9:00", "23:59:59", None]),
            "pay_insert_filename": choice(
                ["a.ret", "A.RET", 'cobrança, "2".ret', "", None]
            ),
            "payment_insert_user": choice(["clerk", "CLERK", " back\\slash ", None]),
        }

    def make_promise() -> dict:
        dates = {"promise_date": choice(DAYS), "contact_date": choice(DAYS)}
        return {
            "client_id": choice(CLIENTS),
            "case_id": sample_case_id(),
            "promise_capital": choice(AMOUNTS),
            **dates,
        }

    def make_balance_change(change_id: int) -> dict:
        day = choice(DAYS)
        return {
            "change_id": change_id,
            "invoice_id": (
                1 if rng.random() < 0.34 else choice([*range(-20, 600), None])
            ),
            "changed_at": day and datetime.combine(day, choice([time.min, time.max])),
            "balance": choice([Decimal(0), choice(AMOUNTS)]),
        }

    payments_with_reversals = [
        make_payment()
        | {"case_id": case_id, "payment_date": day, "payed_capital": Decimal(amount)}
        for case_id in range(3, 20)
        for day, amount in (
            (january(-30), 777),
            (january(5), -777),
            (choice(DAYS), -777),
        )
    ]
    bands = [
        {
            "client_id": client_id,
            "dpd_on_payment_day_from": dpd_from,
            "dpd_on_payment_day_to": dpd_to,
            "commission_rate": rate
            and Decimal(rate) + Decimal(date_from.year - 2024) / 200,
            "date_from": date_from,
            "date_to": date_to,
        }
        for client_id in (516, 7, 99, None)
        for date_from, date_to in VALIDITY_PERIODS
        for dpd_from, dpd_to, rate in BANDS
        if client_id == 516 or rng.random() < 0.7
    ]
    return {
        "collection_case": [make_case(case_id) for case_id in range(1, NUM_CASES + 1)],
        "invoice": [make_invoice(invoice_id) for invoice_id in range(-20, 580)],
        "case_attribute": with_duplicates([make_attribute() for _ in range(120)]),
        "debtor": [
            {"debtor_id": debtor_id, "persons_id": choice([*range(1, 18), None])}
            for debtor_id in range(1, 22)
        ],
        "persons": [
            {"persons_id": person_id, "persons_born_number": choice(TAX_NUMBERS)}
            for person_id in range(1, 16)
        ],
        "payment": with_duplicates(
            [make_payment() for _ in range(400)] + payments_with_reversals
        ),
        "promise": with_duplicates([make_promise() for _ in range(250)]),
        "commission_by_dpd": bands,
        "due_date_review": [
            {
                "invoice_id": invoice_id,
                "review_date": choice(DAYS[:-1]),
                "swapped": choice([0, 1]),
            }
            for invoice_id in range(60)
        ],
        "balance_change": [make_balance_change(change_id) for change_id in range(2500)],
    }


def generate_edge_case_description(rng: Random) -> str | None:
    """Generate an invoice description whose lines may be missing, duplicated, misspelt, reordered or concatenated."""
    choice = rng.choice
    lines = [
        choice(["NN:", "NN: ", "Titulo:", "nn:", "Título:"])
        + choice([choice(TITLES), str(rng.randrange(500))]),
        choice(["Competencia: ", "Competencia:", " COMPETENCIA: "])
        + choice([choice(DATE_TEXTS[:2]), choice(DATE_TEXTS)]),
        choice(["Vencimento: ", "Vencimento:   "])
        + choice([choice(DATE_TEXTS[:8]), choice(DATE_TEXTS)]),
        choice(["DPD: ", "DPD:", "DPD :"]) + choice(NUMBER_TEXTS),
        choice(
            ["Cobrança avulsa", "Obs: DPD: 3", "Obs: ver Titulo:9", "DPD: 1", " : ", ""]
        ),
    ]
    sampled_lines = rng.sample(lines, choice([5, 5, 5, 5, 4, 3, 0]))
    return (
        choice(["\n", "\n", "\n", "\r\n", " | ", "\r"]).join(sampled_lines)
        if rng.random() < 0.97
        else None
    )

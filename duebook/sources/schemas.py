"""Declared schemas of the source tables.

Only the IDs of cases, invoices, debtors, persons, reviews and changes are unique. Every other column
may contain nulls, duplicates or orphaned foreign keys.
"""

SCHEMAS: dict[str, dict[str, str]] = {
    "collection_case": {
        "case_id": "bigint",
        "client_id": "bigint",
        "ref_number": "string",
        "client_ref_number": "string",
        "case_statute_id": "int",
        "debtor_id": "bigint",
    },
    "invoice": {
        "invoice_id": "bigint",
        "case_id": "bigint",
        "invoice_number": "string",
        "update_date": "timestamp_ntz",
        "original_capital": "decimal(18,2)",
        "actual_capital": "decimal(18,2)",
        "description": "string",
    },
    "case_attribute": {
        "case_id": "bigint",
        "case_attribute_type_id": "int",
        "case_attribute_value": "string",
    },
    "debtor": {
        "debtor_id": "bigint",
        "persons_id": "bigint",
    },
    "persons": {
        "persons_id": "bigint",
        "persons_born_number": "string",
    },
    "payment": {
        "payment_id": "bigint",
        "case_id": "bigint",
        "payment_date": "date",
        "payed_capital": "decimal(18,2)",
        "payment_insert_date": "date",
        "payment_insert_time": "string",
        "pay_insert_filename": "string",
        "payment_insert_user": "string",
    },
    "promise": {
        "client_id": "bigint",
        "case_id": "bigint",
        "promise_date": "date",
        "promise_capital": "decimal(18,2)",
        "contact_date": "date",
    },
    "commission_by_dpd": {
        "client_id": "bigint",
        "dpd_on_payment_day_from": "int",
        "dpd_on_payment_day_to": "int",
        "commission_rate": "decimal(9,4)",
        "date_from": "date",
        "date_to": "date",
    },
    "due_date_review": {
        "invoice_id": "bigint",
        "review_date": "date",
        "swapped": "int",
    },
    "balance_change": {
        "change_id": "bigint",
        "invoice_id": "bigint",
        "changed_at": "timestamp_ntz",
        "balance": "decimal(18,2)",
    },
}

# Inputs of the monthly commission build. Excludes reviews (training labels) and balance changes (history).
BUILD_SOURCES = tuple(
    name for name in SCHEMAS if name not in ("due_date_review", "balance_change")
)


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())

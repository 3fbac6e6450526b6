"""Normalize and validate Brazilian tax IDs: CPF for individuals, CNPJ for companies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, translate, when

# Formatting characters to strip, and the expected digit count of each document type.
PUNCTUATION = ".-/ "
CPF_DIGITS = 11
CNPJ_DIGITS = 14


def normalize_document_number(number: str) -> Column:
    """Strip formatting characters from a document number."""
    return translate(number, PUNCTUATION, "")


def document_type(number: str) -> Column:
    """Return 'CNPJ' if the normalized number is longer than a CPF, otherwise 'CPF' (including for nulls)."""
    return when(
        length(normalize_document_number(number)) > CPF_DIGITS, "CNPJ"
    ).otherwise("CPF")


def validate_document_number(number: str) -> Column:
    """Return 'ok' or the first validation error. Check digits are not verified."""
    normalized = normalize_document_number(number)
    return (
        when(normalized.isNull() | (normalized == ""), "missing")
        .when(normalized.rlike("[^0-9]"), "not_digits")
        .when(~length(normalized).isin(CPF_DIGITS, CNPJ_DIGITS), "bad_length")
        .when(normalized.rlike(r"^(.)\1*$"), "placeholder")
        .otherwise("ok")
    )


def valid_document_or_null(number: str) -> Column:
    """Return the normalized number if it is a valid debtor identifier, otherwise null."""
    return when(
        validate_document_number(number) == "ok", normalize_document_number(number)
    )

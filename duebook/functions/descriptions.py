"""Extract fields from free-text descriptions. Malformed text yields null and never fails a job."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    expr,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    rlike,
    substring_index,
    trim,
    when,
)

from duebook.settings import Markers

# Maximum number of characters read after the marker for date fields and the days-past-due field.
DATE_FIELD_WIDTH = 50
NUMBER_FIELD_WIDTH = 20


def title_code(text: str, markers: Markers) -> Column:
    """Extract the rest of the line after the first matching title marker, preserving any carriage return."""
    return trim(
        coalesce(
            *(
                _extract_after_marker(text, marker, r"[^\n]*", markers.ignore_case)
                for marker in markers.title
            )
        )
    )


def accrual_text(text: str, markers: Markers) -> Column:
    """Extract the raw accrual date field, up to the end of its line."""
    return trim(
        _extract_field(
            text, markers.accrual, rf"[^\r\n]{{0,{DATE_FIELD_WIDTH}}}", markers
        )
    )


def due_text(text: str, markers: Markers) -> Column:
    """Extract the raw due date field, up to the end of its line."""
    return trim(
        _extract_field(text, markers.due, rf"[^\r\n]{{0,{DATE_FIELD_WIDTH}}}", markers)
    )


def days_past_due(text: str, markers: Markers) -> Column:
    """Parse the leading integer of the days-past-due field: -12 for `DPD: -12 dias`, null for `DPD: 5-3`."""
    field = _extract_field(
        text, markers.dpd, rf"[ 0-9-]{{0,{NUMBER_FIELD_WIDTH}}}", markers
    )
    return substring_index(ltrim(field), " ", 1).try_cast("int")


def extract_line_tags(text: str) -> Column:
    """Extract the trimmed text before each line's first colon, or an empty string if the line has no tag."""
    # Neither branch backtracks, and the second consumes an untagged line in one match, so long remarks stay cheap.
    return regexp_extract_all(
        text, lit(r" *+((?>[^:\r\n]*[^ :\r\n])) *+:[^\r\n]*|[^\r\n]+")
    )


def parse_integer(text: str) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces; return null for anything else."""
    return expr(
        rf"CASE WHEN {text} RLIKE r'^ *[+-]?[0-9]+ *\z' THEN try_cast({text} AS int) END"
    )


def _extract_field(
    text: str, marker: str, value_pattern: str, markers: Markers
) -> Column:
    field = _extract_after_marker(text, marker, value_pattern, markers.ignore_case)
    if markers.read_unmarked:
        return field.otherwise(
            regexp_extract(text, f"(?s)^.{{{len(marker) - 1}}}({value_pattern})", 1)
        )
    return field


def _extract_after_marker(
    text: str, marker: str, value_pattern: str, ignore_case: bool
) -> Column:
    """Extract `value_pattern` right after the first `marker`; null rather than empty if the marker is missing."""
    marker_pattern = ("(?iu)" if ignore_case else "") + re.escape(marker)
    has_marker = (
        rlike(text, lit(marker_pattern)) if ignore_case else contains(text, lit(marker))
    )
    return when(
        has_marker, regexp_extract(text, f"{marker_pattern}({value_pattern})", 1)
    )

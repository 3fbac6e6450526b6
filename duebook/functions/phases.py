"""Collection phases: the fifteen days-past-due buckets used to group reports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class Phase(NamedTuple):
    letter: str
    first_day: int
    last_day: int
    percent: int

    @property
    def label(self) -> str:
        return f"{self.letter} - {self.first_day} A {self.last_day} | {self.percent}%"


# Each phase's inclusive range of days past due, and the commission percentage shown in its label.
# The rate actually applied comes from the client's schedule and may differ.
PHASES = (
    Phase("A", 1, 30, 6),
    Phase("B", 31, 60, 11),
    Phase("C", 61, 90, 13),
    Phase("D", 91, 120, 15),
    Phase("E", 121, 180, 18),
    Phase("F", 181, 240, 20),
    Phase("G", 241, 270, 21),
    Phase("H", 271, 300, 22),
    Phase("I", 301, 330, 24),
    Phase("J", 331, 360, 28),
    Phase("K", 361, 540, 30),
    Phase("L", 541, 720, 35),
    Phase("M", 721, 1440, 40),
    Phase("N", 1441, 1800, 40),
    Phase("O", 1801, 99999, 40),
)


def phase_label(days_past_due: str) -> Column:
    """Map days past due to a phase label; empty if the value is null, not yet due or beyond the last phase."""
    when_clauses = " ".join(
        f"WHEN {days_past_due} <= {phase.last_day} THEN '{phase.label}'"
        for phase in PHASES
    )
    return expr(f"CASE WHEN {days_past_due} < 1 THEN '' {when_clauses} ELSE '' END")


def parse_label_rate(label: str) -> Column:
    """Parse a phase label's trailing percentage as a decimal rate; null for an empty label."""
    return expr(
        f"CAST(CAST(nullif(regexp_extract({label}, '([0-9]+)%$', 1), '') AS int) * 0.01 AS decimal(9,4))"
    )

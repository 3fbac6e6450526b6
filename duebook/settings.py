"""Run parameters. Jobs never read the system clock, so results are reproducible for the same settings."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass, replace
from datetime import date, timedelta


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month `month_offset` months after `day`."""
    first_day = month_start(day, month_offset)
    return first_day + timedelta(
        days=monthrange(first_day.year, first_day.month)[1] - 1
    )


def month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month from `start` through the month of `end`, inclusive."""
    return [
        month_end(start, n)
        for n in range((end.year - start.year) * 12 + end.month - start.month + 1)
    ]


@dataclass(frozen=True)
class Markers:
    """The labels that prefix the fields of an invoice description.

    title: title markers in priority order; the first listed marker present in the text is used.
    ignore_case: match markers as a database with a case-insensitive collation would.
    read_unmarked: if a date or number marker is missing, parse the field as if the marker were
        positioned just before the text, like SQL that does not check for a match. If False, the field is null.
    """

    title: tuple[str, ...] = ("NN:", "Titulo:")
    accrual: str = "Competencia:"
    due: str = "Vencimento:"
    dpd: str = "DPD:"
    ignore_case: bool = False
    read_unmarked: bool = False

    @property
    def tags(self) -> list[str]:
        """The markers without their trailing colons."""
        return [
            marker.removesuffix(":")
            for marker in (*self.title, self.accrual, self.due, self.dpd)
        ]


@dataclass(frozen=True)
class Settings:
    """Job parameters and output locations.

    client_id: the creditor for single-client jobs; None selects all clients.
    attribute_type: the case attribute type that stores live days past due.
    as_of: the reference date for the run month, invoice aging and effective rates.
    warehouse: the root directory for tables, models and streaming checkpoints. If unset, each job is a
        trial run that writes to a new subdirectory of the session's checkpoint directory.
    reports: the directory for CSV reports; defaults to `reports` under the warehouse.
    markers: the markers used to parse invoice descriptions.
    bytes_per_batch: the approximate size of the source files read per micro-batch.
    poll_every: the trigger interval, such as '5 minutes', at which a stream polls for new files indefinitely.
        If unset, a stream processes the available data, stops, and resumes from there on its next run.
    """

    client_id: int | None = 516
    attribute_type: int = 560
    as_of: date = date(2024, 1, 31)
    warehouse: str | None = None
    reports: str | None = None
    markers: Markers = Markers()
    bytes_per_batch: int = 64 << 30
    poll_every: str | None = None

    @property
    def month_start(self) -> date:
        return month_start(self.as_of)

    @property
    def month_end(self) -> date:
        return month_end(self.as_of)

    def one_client(self) -> int:
        """Return the client ID for a job whose output supports only one client, raising if it is None."""
        if self.client_id is None:
            raise ValueError(
                "this job runs for one client; commission_all_clients builds the fact for all"
            )
        return self.client_id

    def for_all_clients(self) -> Settings:
        return replace(self, client_id=None)

    def on(self, as_of: date) -> Settings:
        return replace(self, as_of=as_of)


DEFAULTS = Settings()

"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

import numpy as np

from duebook.functions.phases import PHASES
from duebook.settings import month_end


def match_greedily(candidates: Iterable[tuple]) -> list[tuple]:
    """Accept `(gap, left, right, ...)` tuples in sorted order, skipping any whose left or right is already matched."""
    matched_left = set()
    matched_right = set()
    matches = []
    for candidate in sorted(candidates):
        _, left, right, *_ = candidate
        if left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
            matches.append(candidate)
    return matches


def merge_overlapping(sets: Iterable[Iterable]) -> set[frozenset]:
    """Merge sets that share members into connected components."""
    component_by_member: dict[object, frozenset] = {}
    for members in map(frozenset, sets):
        merged = members.union(
            *(component_by_member.get(member, ()) for member in members)
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return set(component_by_member.values())


def subset_sums(amounts: Iterable) -> set:
    sums = {0}
    for amount in amounts:
        sums |= {total + amount for total in sums}
    return sums


def area_under_curve(labels: Sequence[int], scores: Sequence) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        [score for label, score in zip(labels, scores) if label == target_label]
        for target_label in (1, 0)
    )
    concordant_pairs = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))


def compute_run_off(
    invoices: Sequence[dict], bands: Sequence[dict], as_of: date
) -> dict[tuple[int, int], np.ndarray]:
    """Forecast opening capital, recovery, unpriced recovery and commission by client and month after a month end."""
    debts = [
        (invoice["client_id"], invoice["dpd_final"], float(amount), paid_on)
        for invoice in invoices
        for amount, paid_on in (
            (invoice["valor_pago"], invoice["update_date"]),
            (invoice["actual_capital_total"], date.max),
        )
        if paid_on and (amount or 0) > 0
    ]
    bands = [tuple(band.values()) for band in bands if None not in band.values()]

    def get_month_end_dpd(dpd: int | None, month: int) -> float:
        return np.nan if dpd is None else dpd + (month_end(as_of, month) - as_of).days

    def get_opening_phase(dpd: int | None, month: int) -> str:
        return "".join(
            phase.letter
            for phase in PHASES
            if phase.first_day <= get_month_end_dpd(dpd, month - 1) <= phase.last_day
        )

    recovery_stats = defaultdict(lambda: np.zeros(3))
    for client_id, dpd, amount, paid_on in debts:
        for month in (-2, -1, 0):
            for segment in (
                (client_id, "all") if paid_on > month_end(as_of, month - 1) else ()
            ):
                recovery_stats[segment, get_opening_phase(dpd, month)] += (
                    1,
                    amount,
                    amount * (paid_on <= month_end(as_of, month)),
                )

    def estimate_recovery_rate(client_id: int, phase: str) -> float:
        client_rate, pooled_rate = (
            recovery_stats[segment, phase][2] / (recovery_stats[segment, phase][1] or 1)
            for segment in (client_id, "all")
        )
        count = recovery_stats[client_id, phase][0]
        return (count * client_rate + 100 * pooled_rate) / (count + 100)

    totals = defaultdict(lambda: np.zeros(4))
    for client_id, dpd, balance, _ in (debt for debt in debts if debt[-1] > as_of):
        for month in range(1, 13):
            recovery = balance * estimate_recovery_rate(
                client_id, get_opening_phase(dpd, month)
            )
            rates = [
                float(rate)
                for band_client_id, dpd_from, dpd_to, rate, date_from, date_to in bands
                if band_client_id == client_id
                and dpd_from <= get_month_end_dpd(dpd, month) <= dpd_to
                and date_from <= month_end(as_of, month) <= date_to
            ]
            totals[client_id, month] += (
                balance,
                recovery,
                0 if rates else recovery,
                recovery * sum(rates),
            )
            balance -= recovery
    return totals

"""Job registry. Each job takes `(spark, source, settings)` and returns its result as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.learning import anomalies, behaviour, forecast, outlook, swaps
from duebook.plans.cash import (
    application,
    controls,
    ledger,
    reconciliation,
    settlements,
    trends,
)
from duebook.plans.commission import (
    agency,
    analysis,
    billing,
    corrections,
    history,
    pricing,
)
from duebook.plans.monthly import handover, reports, tables
from duebook.plans.portfolio import aging, balances, cases, debtors
from duebook.plans.promises import tracking
from duebook.plans.quality import descriptions, due_dates, integrity, titles
from duebook.streaming import invoices, payments, periods, promises

Job = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Job, ...]] = {
    "monthly": (
        reports.build_and_publish,
        tables.warehouse_refresh,
        tables.client_cases,
        tables.invoice_fields,
        tables.invoice_due_repair,
        tables.invoice_title_dedup,
        tables.invoice_phase,
        tables.invoice_rollup,
        tables.debtor_documents,
        tables.case_promises,
        tables.active_commission_bands,
        tables.month_payments,
        tables.daily_paid_totals,
        tables.payment_invoice_match,
        tables.commission_fact,
        reports.detail_report,
        reports.phase_summary_report,
        handover.warehouse_catalog,
        handover.report_manifest,
    ),
    "commission": (
        agency.commission_all_clients,
        agency.commission_client_rerun,
        agency.client_statements,
        history.commission_backfill,
        history.commission_fact_merge,
        billing.billed_commission_ledger,
        corrections.commission_true_up,
        corrections.commission_clawbacks,
        corrections.overcredited_invoices,
        pricing.commission_on_payment_day,
        pricing.rate_change_impact,
        pricing.phase_rate_mismatch,
        pricing.commission_schedule_check,
        analysis.commission_cube,
        analysis.top_commission_cases,
        analysis.commission_audit_sample,
    ),
    "cash": (
        ledger.payment_ledger_upsert,
        ledger.payment_reversals,
        reconciliation.match_exceptions,
        reconciliation.case_cash_reconciliation,
        application.same_day_payment_split,
        application.oldest_first_allocation,
        application.nearest_date_match,
        settlements.invoice_set_match,
        controls.duplicate_payment_imports,
        controls.payment_file_totals,
        controls.late_payment_postings,
        trends.monthly_collections,
        trends.approx_paying_debtors,
    ),
    "promises": (
        tracking.latest_promise,
        tracking.promise_outcomes,
        tracking.payment_promise_attribution,
    ),
    "portfolio": (
        aging.portfolio_aging,
        aging.phase_migration,
        aging.recovery_by_vintage,
        aging.approx_dpd_percentiles,
        balances.receivables_roll_forward,
        balances.settlement_curve,
        cases.case_overview,
        cases.heavy_cases,
        debtors.debtor_exposure,
        debtors.linked_case_groups,
    ),
    "quality": (
        integrity.source_load_check,
        integrity.orphan_references,
        integrity.document_quality,
        descriptions.description_quarantine,
        descriptions.description_tag_census,
        descriptions.lenient_reading_changes,
        due_dates.due_repair_audit,
        due_dates.suspect_due_repairs,
        due_dates.dpd_disagreement,
        titles.discarded_titles,
        titles.titles_across_cases,
        titles.attribute_fanout,
    ),
    "streaming": (
        invoices.stream_invoice_intake,
        invoices.stream_title_dedup,
        payments.stream_daily_collections,
        payments.stream_commission,
        promises.stream_case_promises,
        promises.stream_broken_promises,
        periods.stream_balance_periods,
    ),
    "learning": (
        swaps.due_swap_model,
        behaviour.promise_kept_model,
        behaviour.payment_propensity_model,
        forecast.collections_forecast,
        outlook.commission_outlook,
        anomalies.invoice_anomaly_scores,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return job.__doc__.splitlines()[0]

-- Each client's invoices of the month with their share of a payment, as of the as-of date and of the
-- thirteen month ends before it.
WITH dated AS (
    SELECT * EXCLUDE (days_late, dpd_final, fase),
        unnest([$as_of] || [last_day($as_of - to_months(n::INTEGER)) FOR n IN range(1, 14)]) AS data_carga
    FROM numbered_invoices
), matched AS (
    SELECT i.*, p.* EXCLUDE (case_id, client_id, month_end, position, payed_capital),
        payed_capital AS payed_capital_original,
        (abs(payed_capital) * 100::HUGEINT)::HUGEINT * (valor_pago * 100)::HUGEINT AS dividend,
        (day_total * 100)::HUGEINT AS divisor
    FROM dated i LEFT JOIN numbered_payments p
        ON p.case_id = i.case_id AND p.position = i.position AND p.month_end = last_day(data_carga)
    WHERE payment_id IS NOT NULL OR last_day(update_date) = last_day(data_carga)
)
SELECT matched.* EXCLUDE (dividend, divisor),
    coalesce((data_carga - data_vencimento)::INTEGER, dpd_invoice, live_dpd) AS dpd_final,
    coalesce(label, '') AS fase,
    if(update_date IS NULL, NULL,
       sign(payed_capital_original) * (dividend // divisor + (2 * (dividend % divisor) >= divisor)::INTEGER) * 0.01
    )::DECIMAL(28, 2) AS payed_capital_proporcional
FROM matched LEFT JOIN phase_ranges ON data_carga - data_vencimento BETWEEN first_day AND last_day

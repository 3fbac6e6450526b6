-- One row per surviving invoice of all clients, aged to the as-of date.
WITH totals AS (
    SELECT client_id, case_id, ref_number, client_ref_number, invoice_id, invoice_number, update_date, dpd_invoice,
        competencia_description AS competencia, vencimento_original, vencimento_description AS data_vencimento,
        sum(invoice_actual_capital)::DECIMAL(28, 2) AS actual_capital_total,
        sum(invoice_original_capital)::DECIMAL(28, 2) AS original_capital_total,
        sum(invoice_original_capital::DECIMAL(28, 2) - invoice_actual_capital)::DECIMAL(28, 2) AS valor_pago,
        max(live_dpd) AS live_dpd,
        listagg(codigo_titulo, ',') AS codigo_titulo
    FROM surviving_invoices
    GROUP BY ALL
)
SELECT totals.*,
    if(actual_capital_total = 0, 'PAGO TOTAL',
       if(actual_capital_total < original_capital_total, 'PAGO PARCIAL', 'EM ABERTO')) AS status_pagamento,
    ($as_of - data_vencimento)::INTEGER AS days_late,
    coalesce(days_late, dpd_invoice, live_dpd) AS dpd_final,
    coalesce(label, '') AS fase
FROM totals LEFT JOIN phase_ranges ON $as_of - data_vencimento BETWEEN first_day AND last_day

SELECT client_id, fase, count(*) AS invoices, count(DISTINCT case_id) AS cases,
    sum(actual_capital_total)::DECIMAL(28, 2) AS open_capital,
    open_capital / sum(open_capital) OVER (PARTITION BY client_id) AS share,
    sum(actual_capital_total * dpd_final) / sum(actual_capital_total) FILTER (dpd_final IS NOT NULL) AS weighted_dpd
FROM cleaned_invoices
WHERE actual_capital_total > 0
GROUP BY client_id, fase

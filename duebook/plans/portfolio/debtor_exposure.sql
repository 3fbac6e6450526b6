SELECT document, count(DISTINCT persons_id) AS persons, count(DISTINCT c.case_id) AS cases,
    count(DISTINCT c.client_id) AS clients, count(invoice_id) AS open_invoices,
    coalesce(sum(actual_capital_total), 0)::DECIMAL(28, 2) AS open_capital, max(dpd_final) AS worst_dpd
FROM case_persons c LEFT JOIN cleaned_invoices i ON i.case_id = c.case_id AND actual_capital_total > 0
WHERE c.client_id IS NOT NULL AND document IS NOT NULL
GROUP BY document

WITH repeated AS (
    SELECT case_id, client_id, count(*) AS attribute_rows, count(DISTINCT case_attribute_value) AS distinct_values
    FROM live_dpd_values JOIN collection_case USING (case_id)
    GROUP BY ALL
    HAVING attribute_rows > 1
)
SELECT r.*, count(invoice_id) AS untitled_invoices,
    (coalesce(sum(invoice_original_capital), 0) * (attribute_rows - 1))::DECIMAL(28, 2) AS overstated_capital,
    (coalesce(sum(invoice_original_capital::DECIMAL(28, 2) - invoice_actual_capital), 0) * (attribute_rows - 1)
    )::DECIMAL(28, 2) AS overstated_paid
FROM repeated r LEFT JOIN described_invoices i ON i.case_id = r.case_id AND coalesce(codigo_titulo, '') = ''
GROUP BY r.case_id, r.client_id, attribute_rows, distinct_values

-- The paid invoices of all clients with their position in the case and their case's total of that day.
SELECT *,
    row_number() OVER (PARTITION BY case_id ORDER BY invoice_number NULLS FIRST, invoice_id) AS position,
    sum(valor_pago) OVER (PARTITION BY case_id, update_date) AS day_total
FROM cleaned_invoices
WHERE valor_pago > 0

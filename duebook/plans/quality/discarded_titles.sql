SELECT d.client_id, case_id, codigo_titulo, d.invoice_id, k.invoice_id AS kept_invoice_id,
    (d.invoice_original_capital::DECIMAL(28, 2) - d.invoice_actual_capital)::DECIMAL(28, 2) AS paid,
    (k.invoice_original_capital::DECIMAL(28, 2) - k.invoice_actual_capital)::DECIMAL(28, 2) AS kept_paid,
    (paid > 0) IS TRUE AND (kept_paid > 0) IS NOT TRUE AS hides_payment
FROM described_invoices d JOIN surviving_invoices k USING (case_id, codigo_titulo)
WHERE codigo_titulo <> '' AND d.invoice_id <> k.invoice_id

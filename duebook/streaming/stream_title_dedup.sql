SELECT case_id, codigo_titulo, invoice_id, dpd_invoice, count(*) OVER title AS copies
FROM described_invoices
WHERE case_id IS NOT NULL AND codigo_titulo <> ''
WINDOW title AS (PARTITION BY case_id, codigo_titulo)
QUALIFY 1 = row_number() OVER (title ORDER BY dpd_invoice DESC NULLS LAST, invoice_id)

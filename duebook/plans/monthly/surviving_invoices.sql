-- The staged rows of all clients that title deduplication keeps.
SELECT * FROM staged_invoices
QUALIFY coalesce(codigo_titulo, '') = '' OR 1 = row_number() OVER (
    PARTITION BY case_id, codigo_titulo ORDER BY dpd_invoice DESC NULLS LAST, invoice_id, live_dpd DESC NULLS LAST)

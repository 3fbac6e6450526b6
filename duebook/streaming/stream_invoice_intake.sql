SELECT invoice_id, case_id, client_id, codigo_titulo, dpd_invoice, competencia_description, vencimento_original,
    vencimento_description,
    if(NOT case_known, 'unknown_case', if(vencimento_description IS NULL, 'no_due_date', 'accepted')) AS route
FROM described_invoices

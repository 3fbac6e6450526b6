SELECT case_id, ref_number, client_ref_number, live_dpd, invoice_id, invoice_number, update_date,
    invoice_original_capital, invoice_actual_capital, codigo_titulo, dpd_invoice,
    competencia_description, vencimento_original, vencimento_description
FROM staged_invoices
WHERE client_id = $client_id

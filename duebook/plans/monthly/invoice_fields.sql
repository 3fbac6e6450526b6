SELECT case_id, ref_number, client_ref_number, live_dpd, invoice_id, invoice_number, update_date,
    invoice_original_capital, invoice_actual_capital, codigo_titulo, competencia_raw, vencimento_raw, dpd_invoice
FROM staged_invoices
WHERE client_id = $client_id

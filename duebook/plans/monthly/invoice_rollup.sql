SELECT case_id, ref_number, client_ref_number, invoice_id, invoice_number, actual_capital_total,
    original_capital_total, valor_pago, valor_pago AS valor_pago_invoice, status_pagamento, live_dpd, dpd_invoice,
    competencia, vencimento_original, data_vencimento, update_date, dpd_final, codigo_titulo, fase
FROM cleaned_invoices
WHERE client_id = $client_id

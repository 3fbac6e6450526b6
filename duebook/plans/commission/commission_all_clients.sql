SELECT f.client_id, f.case_id, f.ref_number, f.client_ref_number, invoice_id, invoice_number, original_capital_total,
    actual_capital_total, valor_pago, status_pagamento, competencia, vencimento_original, data_vencimento,
    codigo_titulo, dpd_invoice, live_dpd, dpd_final, fase, update_date, promise_date, promise_capital, contact_date,
    case_statute_id, persons_born_number, documento_tipo, payment_id, payment_date, payed_capital_original,
    payed_capital_proporcional, commission_rate, valor_comissao, payment_insert_date, payment_insert_time,
    pay_insert_filename, payment_insert_user, data_carga
FROM priced_history f
LEFT JOIN promises_per_case USING (client_id, case_id)
LEFT JOIN case_persons d ON d.case_id = f.case_id AND d.persons_id IS NOT NULL
WHERE data_carga = $as_of

SELECT data_carga, case_id, invoice_id, valor_pago, dpd_final, fase, payment_id, payed_capital_proporcional,
    commission_rate, valor_comissao
FROM priced_history
WHERE client_id = $client_id AND data_carga = last_day(data_carga)
    AND date_diff('month', data_carga, $as_of + 1) <= 13

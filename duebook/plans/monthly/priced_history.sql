-- The credited invoices, once for each band that holds them on their as-of date.
SELECT i.*, commission_rate, round(payed_capital_proporcional * commission_rate, 2)::DECIMAL(28, 2) AS valor_comissao
FROM credited_history i LEFT JOIN commission_by_dpd b
    ON b.client_id = i.client_id AND data_carga BETWEEN date_from AND date_to
    AND dpd_final BETWEEN dpd_on_payment_day_from AND dpd_on_payment_day_to

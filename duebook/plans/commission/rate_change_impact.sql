SELECT i.client_id, fase, count(DISTINCT invoice_id) AS invoices,
    coalesce(sum(round(payed_capital_proporcional * commission_rate, 2))
        FILTER ($as_of BETWEEN date_from AND date_to), 0)::DECIMAL(28, 2) AS current_commission,
    coalesce(sum(round(payed_capital_proporcional * commission_rate, 2))
        FILTER (make_date(year($as_of) + 1, 1, 1) BETWEEN date_from AND date_to), 0)::DECIMAL(28, 2) AS next_commission,
    (next_commission - current_commission)::DECIMAL(28, 2) AS difference
FROM credited_history i LEFT JOIN commission_by_dpd b
    ON b.client_id = i.client_id AND dpd_final BETWEEN dpd_on_payment_day_from AND dpd_on_payment_day_to
WHERE data_carga = $as_of AND payed_capital_proporcional IS NOT NULL
GROUP BY i.client_id, fase

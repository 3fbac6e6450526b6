WITH matched AS (
    SELECT client_id, invoice_id, payment_id, payment_date, payed_capital_proporcional,
        (payment_date - data_vencimento)::INTEGER AS dpd_on_payment_day,
        sum(valor_comissao)::DECIMAL(28, 2) AS as_of_commission
    FROM commission_all_clients
    WHERE payment_id IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT m.*, min(commission_rate) AS payment_day_rate
    FROM matched m LEFT JOIN commission_by_dpd b
        ON b.client_id = m.client_id AND payment_date BETWEEN date_from AND date_to
        AND dpd_on_payment_day BETWEEN dpd_on_payment_day_from AND dpd_on_payment_day_to
    GROUP BY ALL
)
SELECT client_id, invoice_id, payment_id, dpd_on_payment_day, payment_day_rate,
    round(payed_capital_proporcional * payment_day_rate, 2)::DECIMAL(28, 2) AS payment_day_commission,
    as_of_commission,
    (coalesce(payment_day_commission, 0) - coalesce(as_of_commission, 0))::DECIMAL(28, 2) AS difference
FROM rated

SELECT case_id, invoice_id, payment_id, payment_date, payed_capital_original, payed_capital_proporcional,
    commission_rate, valor_comissao
FROM commission_fact
WHERE payment_id IS NOT NULL

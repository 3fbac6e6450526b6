SELECT invoice_id, dpd_final, fase,
    (TRY_CAST(rtrim(split_part(fase, '| ', 2), '%') AS INTEGER) * 0.01)::DECIMAL(9, 4) AS label_rate, commission_rate,
    if(label_rate IS NULL, 'no_label', if(commission_rate IS NULL, 'no_rate', 'different')) AS reason,
    round(payed_capital_proporcional * label_rate, 2)::DECIMAL(28, 2) AS label_commission, valor_comissao
FROM commission_fact
WHERE label_rate IS DISTINCT FROM commission_rate

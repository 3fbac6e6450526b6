SELECT client_id, case_id, invoice_id, max(valor_pago) AS valor_pago, count(*) AS months,
    sum(credited)::DECIMAL(28, 2) AS credited, coalesce(sum(commission), 0)::DECIMAL(28, 2) AS commission,
    (sum(credited) - max(valor_pago))::DECIMAL(28, 2) AS excess
FROM monthly_credits
WHERE run = 'billed' AND credited IS NOT NULL AND date_diff('month', billed_on, $as_of) <= 12
GROUP BY client_id, case_id, invoice_id
HAVING excess > 0

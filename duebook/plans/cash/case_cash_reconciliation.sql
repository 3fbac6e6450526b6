WITH entries AS (
    SELECT case_id, 1 AS is_payment, payed_capital AS paid_in FROM month_payments
    UNION ALL BY NAME SELECT case_id, 1 AS is_match, payed_capital AS paired FROM payment_invoice_match
    UNION ALL BY NAME
    SELECT case_id, any_value(payed_capital_proporcional) AS share, sum(valor_comissao) AS earned
    FROM commission_fact
    GROUP BY case_id, invoice_id
)
SELECT case_id, count(is_payment) AS payments, coalesce(sum(paid_in), 0)::DECIMAL(28, 2) AS received,
    count(is_match) AS matched_payments, coalesce(sum(paired), 0)::DECIMAL(28, 2) AS matched,
    coalesce(sum(share), 0)::DECIMAL(28, 2) AS credited, coalesce(sum(earned), 0)::DECIMAL(28, 2) AS commission,
    (received - matched)::DECIMAL(28, 2) AS unmatched, (matched - credited)::DECIMAL(28, 2) AS not_credited
FROM entries
GROUP BY case_id

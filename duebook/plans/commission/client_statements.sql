WITH lines AS (
    SELECT client_id, false AS is_total, fase, count(*) AS qtd_invoices,
        sum(payed_capital_proporcional) AS valor_pago_total,
        first(commission_rate ORDER BY case_id, invoice_number NULLS FIRST, invoice_id, commission_rate) AS rate,
        sum(valor_comissao) AS commission
    FROM commission_all_clients
    WHERE valor_comissao IS NOT NULL
    GROUP BY client_id, fase
    UNION ALL
    SELECT client_id, true, 'TOTAL', count(valor_comissao),
        coalesce(sum(payed_capital_proporcional) FILTER (valor_comissao IS NOT NULL), 0), NULL,
        coalesce(sum(valor_comissao), 0)
    FROM commission_all_clients
    GROUP BY client_id
)
SELECT client_id, (row_number() OVER (PARTITION BY client_id ORDER BY is_total, fase))::INTEGER AS line_no, fase,
    qtd_invoices, valor_pago_total::DECIMAL(28, 2) AS valor_pago_total, rate AS commission_rate,
    commission::DECIMAL(28, 2) AS valor_comissao
FROM lines

WITH states AS (
    SELECT data_carga, invoice_id, payment_id, fase, sum(valor_comissao)::DECIMAL(28, 2) AS commission
    FROM priced_history
    WHERE client_id = $client_id
    GROUP BY ALL
)
SELECT invoice_id,
    CASE WHEN o.data_carga IS NULL THEN 'insert' WHEN n.data_carga IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.payment_id AS old_payment_id, n.payment_id AS new_payment_id, o.fase AS old_fase, n.fase AS new_fase,
    o.commission AS old_commission, n.commission AS new_commission
FROM (SELECT * FROM states WHERE data_carga = last_day($as_of - INTERVAL 1 MONTH)) o
FULL JOIN (SELECT * FROM states WHERE data_carga = $as_of) n USING (invoice_id)
WHERE o.payment_id IS DISTINCT FROM n.payment_id OR o.fase IS DISTINCT FROM n.fase
    OR o.commission IS DISTINCT FROM n.commission

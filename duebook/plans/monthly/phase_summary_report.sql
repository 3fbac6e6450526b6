SELECT * EXCLUDE (client_id) FROM client_statements WHERE client_id = $client_id
UNION ALL
SELECT 1, 'TOTAL', 0, 0::DECIMAL(28, 2), NULL, 0::DECIMAL(28, 2)
WHERE NOT EXISTS (SELECT 1 FROM commission_fact)

SELECT DISTINCT case_id, update_date AS update_dia, day_total::DECIMAL(28, 2) AS valor_pago_total_dia
FROM numbered_invoices
WHERE client_id = $client_id

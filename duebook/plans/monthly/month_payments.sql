SELECT case_id, * EXCLUDE (case_id, client_id, month_end, position)
FROM numbered_payments
WHERE client_id = $client_id AND month_end = last_day($as_of)

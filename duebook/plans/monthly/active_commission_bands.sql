SELECT * EXCLUDE (client_id, date_from, date_to)
FROM commission_by_dpd
WHERE client_id = $client_id AND date_from <= $as_of AND date_to >= $as_of

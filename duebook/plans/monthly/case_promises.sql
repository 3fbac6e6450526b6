SELECT * EXCLUDE (client_id, promise_rows) FROM promises_per_case WHERE client_id = $client_id

SELECT * EXCLUDE (client_id) FROM collection_case WHERE client_id = $client_id

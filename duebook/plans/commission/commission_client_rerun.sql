SELECT * FROM commission_all_clients WHERE client_id = $client_id

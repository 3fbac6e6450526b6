SELECT case_id, case_statute_id, persons_born_number, documento_tipo
FROM case_persons
WHERE client_id = $client_id AND persons_id IS NOT NULL

SELECT client_id,
    CASE WHEN persons_id IS NULL THEN 'no_person'
         WHEN coalesce(bare_number, '') = '' THEN 'missing'
         WHEN NOT regexp_full_match(bare_number, '[0-9]+') THEN 'not_digits'
         WHEN length(bare_number) NOT IN (11, 14) THEN 'bad_length'
         WHEN document IS NULL THEN 'placeholder'
         ELSE 'ok' END AS verdict,
    documento_tipo, count(*) AS cases, count(DISTINCT persons_id) AS persons
FROM case_persons
GROUP BY ALL

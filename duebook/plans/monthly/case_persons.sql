-- Every case with the person behind its debtor, if known, and that person's bare and usable tax number.
SELECT c.*, p.persons_id, persons_born_number,
    regexp_replace(persons_born_number, '[./ -]', '', 'g') AS bare_number,
    CASE WHEN p.persons_id IS NOT NULL THEN if(length(bare_number) > 11, 'CNPJ', 'CPF') END AS documento_tipo,
    CASE WHEN regexp_full_match(bare_number, '[0-9]{11}|[0-9]{14}') AND replace(bare_number, bare_number[1], '') <> ''
         THEN bare_number END AS document
FROM collection_case c LEFT JOIN debtor d USING (debtor_id) LEFT JOIN persons p ON p.persons_id = d.persons_id

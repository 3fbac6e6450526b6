SELECT client_id, trim(split_part(line, ':', 1), ' ') AS tag, count(*) AS lines, count(DISTINCT invoice_id) AS invoices,
    min(invoice_id) AS first_invoice_id, tag IN ('NN', 'Titulo', 'Competencia', 'Vencimento', 'DPD') AS known
FROM (SELECT invoice_id, case_id, unnest(regexp_split_to_array(description, '[\r\n]')) AS line FROM invoice)
LEFT JOIN collection_case USING (case_id)
WHERE contains(line, ':') AND tag <> ''
GROUP BY client_id, tag

SELECT client_id, trim(codigo_titulo, e' \t\r') AS title, count(DISTINCT (case_id, codigo_titulo)) AS survivors,
    count(DISTINCT case_id) AS cases, count(*) AS invoices, min(invoice_id) AS first_invoice_id
FROM described_invoices
WHERE client_id IS NOT NULL AND title <> ''
GROUP BY client_id, title
HAVING survivors > 1

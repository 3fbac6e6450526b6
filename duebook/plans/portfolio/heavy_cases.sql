SELECT client_id, case_id, count(*) AS invoices,
    (sum(invoices) OVER (PARTITION BY client_id))::BIGINT AS client_invoices
FROM invoice JOIN collection_case USING (case_id)
WHERE client_id IS NOT NULL
GROUP BY client_id, case_id
QUALIFY 100 * invoices >= client_invoices

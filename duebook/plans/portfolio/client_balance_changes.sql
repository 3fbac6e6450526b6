-- The known balances of the clients' invoices up to the as-of date, numbered in their order.
SELECT client_id, invoice_id, changed_at::DATE AS day, balance::DECIMAL(28, 2) AS balance,
    row_number() OVER history AS step, lag(balance) OVER history AS before
FROM balance_change JOIN invoice USING (invoice_id) JOIN collection_case USING (case_id)
WHERE balance IS NOT NULL AND changed_at::DATE <= $as_of AND client_id IS NOT NULL
WINDOW history AS (PARTITION BY invoice_id ORDER BY changed_at, change_id)

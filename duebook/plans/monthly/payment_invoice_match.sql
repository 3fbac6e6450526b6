SELECT invoice_id, case_id, p.* EXCLUDE (case_id, client_id, month_end, position)
FROM numbered_invoices i JOIN numbered_payments p USING (case_id, position)
WHERE i.client_id = $client_id AND month_end = last_day($as_of)

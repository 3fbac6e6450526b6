-- The invoices of all clients, once per live days-past-due row of their case.
SELECT described_invoices.*, live_dpd
FROM described_invoices LEFT JOIN live_dpd_values USING (case_id)
WHERE client_id IS NOT NULL

-- Every pair that nearest_date_match may accept.
SELECT payment_id, invoice_id, p.case_id, payed_capital AS amount, abs(payment_date - update_date)::INTEGER AS gap_days
FROM payment_ledger_upsert p JOIN numbered_invoices i ON i.case_id = p.case_id AND valor_pago = payed_capital
WHERE gap_days <= 5

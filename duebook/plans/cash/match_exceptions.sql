WITH payments AS (
    SELECT * FROM numbered_payments WHERE client_id = $client_id AND month_end = last_day($as_of)
)
SELECT case_id, position, 'payment_without_invoice' AS kind, payment_id, NULL::BIGINT AS invoice_id,
    payed_capital::DECIMAL(28, 2) AS amount, payment_date AS on_date
FROM payments ANTI JOIN numbered_invoices USING (case_id, position)
UNION ALL
SELECT case_id, position, 'invoice_without_payment', NULL, invoice_id, valor_pago, update_date
FROM numbered_invoices ANTI JOIN payments USING (case_id, position)
WHERE client_id = $client_id AND last_day(update_date) = last_day($as_of)

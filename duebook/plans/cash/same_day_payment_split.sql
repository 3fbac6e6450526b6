WITH cash AS (
    SELECT case_id, payment_date AS update_date, sum(payed_capital)::DECIMAL(28, 2) AS day_cash
    FROM payment_ledger_upsert
    GROUP BY ALL
    HAVING day_cash > 0
), exact AS (
    SELECT *, (day_cash * 100)::HUGEINT AS day_cents, day_cents * (valor_pago * 100)::HUGEINT AS dividend,
        (day_total * 100)::HUGEINT AS divisor
    FROM numbered_invoices JOIN cash USING (case_id, update_date)
), ranked AS (
    SELECT *, day_cents - sum(dividend // divisor) OVER (PARTITION BY case_id, update_date) AS spare_cents,
        row_number() OVER (PARTITION BY case_id, update_date ORDER BY dividend % divisor DESC, invoice_id) AS place
    FROM exact
)
SELECT invoice_id, case_id, update_date AS paid_on, day_cash,
    ((dividend // divisor + (place <= spare_cents)::INTEGER) * 0.01)::DECIMAL(28, 2) AS share
FROM ranked

WITH payments AS (
    SELECT case_id, payment_id, payed_capital,
        sum(payed_capital) OVER (PARTITION BY case_id ORDER BY payment_date, payment_id) AS paid_so_far
    FROM payment_ledger_upsert
    WHERE case_id IS NOT NULL AND payed_capital > 0 AND payment_date <= $as_of
), debts AS (
    SELECT case_id, invoice_id, original_capital_total AS debt,
        sum(debt) OVER (PARTITION BY case_id ORDER BY data_vencimento NULLS LAST, invoice_id) AS owed_so_far
    FROM cleaned_invoices
    WHERE debt > 0
), applied AS (
    SELECT case_id, payment_id, invoice_id,
        least(paid_so_far, owed_so_far) - greatest(paid_so_far - payed_capital, owed_so_far - debt) AS part
    FROM payments JOIN debts USING (case_id)
    WHERE paid_so_far > owed_so_far - debt AND owed_so_far > paid_so_far - payed_capital
)
SELECT case_id, payment_id, invoice_id, part::DECIMAL(28, 2) AS amount FROM applied
UNION ALL
SELECT case_id, payment_id, NULL, (payed_capital - coalesce(sum(part), 0))::DECIMAL(28, 2) AS surplus
FROM payments LEFT JOIN applied USING (case_id, payment_id)
GROUP BY case_id, payment_id, payed_capital
HAVING surplus > 0

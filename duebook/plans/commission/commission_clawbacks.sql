WITH undone AS (
    SELECT original_payment_id AS payment_id, min(payment_id) AS reversal_id
    FROM payment_reversals
    WHERE earlier_month AND last_day(payment_date) = last_day($as_of)
    GROUP BY original_payment_id
)
SELECT client_id, case_id, invoice_id, billed_on AS month_end, payment_id, reversal_id,
    coalesce(sum(commission) FILTER (run = 'billed'), 0)::DECIMAL(28, 2) AS billed,
    sum(if(run = 'billed', -commission, commission))::DECIMAL(28, 2) AS true_up
FROM monthly_credits JOIN undone USING (payment_id)
WHERE billed_on < $as_of
GROUP BY ALL
HAVING billed > 0 OR billed + true_up > 0

WITH terms AS (
    SELECT DISTINCT case_id, contact_date, promise_date, promise_capital
    FROM promise
    WHERE case_id IS NOT NULL AND promise_capital > 0 AND contact_date <= promise_date
)
SELECT t.*, coalesce(sum(payed_capital), 0)::DECIMAL(28, 2) AS paid,
    if(paid >= promise_capital, 'kept', if(promise_date > $as_of, 'open', if(paid > 0, 'partial', 'broken'))) AS outcome
FROM terms t LEFT JOIN payment_ledger_upsert p
    ON p.case_id = t.case_id AND payment_date BETWEEN contact_date AND least(promise_date, $as_of)
GROUP BY t.case_id, contact_date, promise_date, promise_capital

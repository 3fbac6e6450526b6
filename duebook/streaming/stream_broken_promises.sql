SELECT case_id, contact_date, promise_date, max(promise_capital) AS promise_capital,
    ($as_of - promise_date)::INTEGER AS days_overdue
FROM promise ANTI JOIN payment p
    ON p.case_id = promise.case_id AND payed_capital > 0 AND payment_date BETWEEN contact_date AND promise_date
WHERE case_id IS NOT NULL AND promise_date BETWEEN contact_date AND $as_of
GROUP BY case_id, contact_date, promise_date

SELECT payment_id, p.case_id, payment_date, contact_date, promise_date, promise_capital,
    (payment_date - contact_date)::INTEGER AS days_after_contact, payment_date <= promise_date AS on_time
FROM payment_ledger_upsert p LEFT JOIN promise ON promise.case_id = p.case_id AND contact_date <= payment_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id ORDER BY contact_date DESC, promise_date DESC NULLS LAST, promise_capital DESC NULLS LAST)

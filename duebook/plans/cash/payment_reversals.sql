SELECT r.payment_id, r.case_id, r.payment_date, r.payed_capital,
    o.payment_id AS original_payment_id, o.payment_date AS original_date,
    last_day(o.payment_date) < last_day(r.payment_date) AS earlier_month
FROM payment_ledger_upsert r LEFT JOIN payment_ledger_upsert o
    ON o.case_id = r.case_id AND o.payed_capital = -r.payed_capital AND o.payment_date <= r.payment_date
WHERE r.payed_capital < 0
QUALIFY 1 = row_number() OVER (PARTITION BY r.payment_id ORDER BY o.payment_date DESC, o.payment_id DESC)

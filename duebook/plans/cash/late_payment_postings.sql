SELECT client_id, date_trunc('month', payment_date)::DATE AS payment_month,
    count(*) AS payments, count(*) FILTER (late) AS late_payments,
    coalesce(sum(payed_capital), 0)::DECIMAL(28, 2) AS collected,
    coalesce(sum(payed_capital) FILTER (late), 0)::DECIMAL(28, 2) AS late_collected,
    (max(first_insert_date - payment_date) FILTER (late))::INTEGER AS longest_delay
FROM (SELECT *, first_insert_date > last_day(payment_date) AS late FROM payment_ledger_upsert)
LEFT JOIN collection_case USING (case_id)
WHERE payment_date IS NOT NULL
GROUP BY ALL

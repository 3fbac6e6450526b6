-- The dated payment rows of all clients with their position in the case and month.
SELECT payment.*, client_id, last_day(payment_date) AS month_end,
    row_number() OVER (
        PARTITION BY case_id, last_day(payment_date)
        ORDER BY payment_date, payment_id, payed_capital NULLS FIRST, payment_insert_date NULLS FIRST,
            payment_insert_time NULLS FIRST, pay_insert_filename NULLS FIRST, payment_insert_user NULLS FIRST
    ) AS position
FROM payment JOIN collection_case USING (case_id)
WHERE client_id IS NOT NULL AND payment_date IS NOT NULL

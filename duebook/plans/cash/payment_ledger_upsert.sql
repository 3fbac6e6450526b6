SELECT *, min(payment_insert_date) OVER (PARTITION BY payment_id) AS first_insert_date
FROM payment
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id
    ORDER BY payment_insert_date DESC NULLS LAST, payment_insert_time DESC NULLS LAST, payment_date DESC NULLS LAST,
        payed_capital DESC NULLS LAST, case_id DESC NULLS LAST, pay_insert_filename DESC NULLS LAST,
        payment_insert_user DESC NULLS LAST)

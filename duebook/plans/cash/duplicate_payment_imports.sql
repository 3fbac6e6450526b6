SELECT case_id, payment_date, payed_capital, count(DISTINCT payment_id) AS payments,
    min(payment_id) AS first_payment_id, count(DISTINCT nullif(pay_insert_filename, '')) AS files,
    (payed_capital::DECIMAL(28, 2) * (payments - 1))::DECIMAL(28, 2) AS excess_capital
FROM payment
WHERE case_id IS NOT NULL AND payment_date IS NOT NULL AND payed_capital > 0
GROUP BY case_id, payment_date, payed_capital
HAVING payments > 1

-- The true numbers that approx_paying_debtors estimates.
SELECT client_id, date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS postings,
    count(DISTINCT debtor_id) AS debtors
FROM payment JOIN collection_case USING (case_id)
WHERE payed_capital > 0 AND payment_date IS NOT NULL AND client_id IS NOT NULL AND debtor_id IS NOT NULL
GROUP BY CUBE (client_id, payment_month)
HAVING count(*) > 0

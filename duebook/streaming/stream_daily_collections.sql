SELECT client_id, payment_date, count(*) AS postings, coalesce(sum(payed_capital), 0)::DECIMAL(28, 2) AS posted,
    max(payed_capital) AS largest
FROM (SELECT DISTINCT * FROM payment WHERE payment_date IS NOT NULL) LEFT JOIN collection_case USING (case_id)
GROUP BY ALL

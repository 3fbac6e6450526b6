SELECT coalesce(pay_insert_filename, '') AS file_name, payment_insert_date, count(*) AS postings,
    count(*) - count(DISTINCT p) AS repeated_postings, count(DISTINCT payment_id) AS payments,
    coalesce(sum(payed_capital) FILTER (payed_capital > 0), 0)::DECIMAL(28, 2) AS credits,
    coalesce(sum(payed_capital) FILTER (payed_capital < 0), 0)::DECIMAL(28, 2) AS reversals,
    count(*) - count(c.case_id) AS unknown_case_postings
FROM payment p LEFT JOIN collection_case c ON c.case_id = p.case_id
GROUP BY file_name, payment_insert_date

SELECT client_id, case_id, coalesce(sum(commission) FILTER (run = 'billed'), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(commission) FILTER (run = 'earned'), 0)::DECIMAL(28, 2) AS earned,
    (earned - billed)::DECIMAL(28, 2) AS true_up
FROM monthly_credits
WHERE billed_on = $as_of
GROUP BY client_id, case_id
HAVING earned <> billed

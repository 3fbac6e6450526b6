WITH marked AS (
    SELECT *, max(step) FILTER (balance > 0) OVER (PARTITION BY invoice_id) AS last_open FROM client_balance_changes
), durations AS (
    SELECT client_id, arg_max(balance, step) <= 0 AS is_settled,
        (coalesce(max(day) FILTER (step = last_open + 1), $as_of) - min(day))::INTEGER AS days
    FROM marked
    GROUP BY client_id, invoice_id
    HAVING arg_min(balance, step) > 0
), steps AS (
    SELECT client_id, days, (sum(count(*)) OVER (PARTITION BY client_id ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_settled) AS settled
    FROM durations
    GROUP BY client_id, days
)
SELECT *, 1 - product(1 - settled / at_risk) OVER (PARTITION BY client_id ORDER BY days) AS settled_share
FROM steps
WHERE settled > 0

WITH paid AS (
    SELECT *, date_trunc('month', payment_date)::DATE AS payment_month
    FROM payment_ledger_upsert JOIN collection_case USING (case_id)
    WHERE client_id IS NOT NULL AND payment_date IS NOT NULL
), months AS (
    SELECT client_id,
        unnest(generate_series(min(payment_month), max(payment_month), INTERVAL 1 MONTH))::DATE AS payment_month
    FROM paid
    GROUP BY client_id
), totals AS (
    SELECT client_id, payment_month, count(payment_id) AS payments, count(DISTINCT case_id) AS paying_cases,
        coalesce(sum(payed_capital), 0)::DECIMAL(28, 2) AS collected
    FROM months LEFT JOIN paid USING (client_id, payment_month)
    GROUP BY ALL
)
SELECT *, (collected - lag(collected) OVER by_month)::DECIMAL(28, 2) AS month_change,
    (sum(collected) OVER by_month)::DECIMAL(28, 2) AS running_total
FROM totals
WINDOW by_month AS (PARTITION BY client_id ORDER BY payment_month)

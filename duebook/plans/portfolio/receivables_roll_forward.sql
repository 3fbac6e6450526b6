WITH months AS (
    SELECT client_id, unnest(generate_series(date_trunc('month', min(day)), $as_of, INTERVAL 1 MONTH))::DATE AS month_start
    FROM client_balance_changes
    GROUP BY client_id
), standings AS (
    SELECT client_id, month_start, arg_max(balance, step) AS at_end,
        arg_max(balance, step) FILTER (day < month_start) AS at_start,
        sum(balance) FILTER (day >= month_start AND step = 1) AS first_balance,
        sum(balance - before) FILTER (day >= month_start AND balance > before) AS up,
        sum(before - balance) FILTER (day >= month_start AND balance < before) AS down
    FROM months JOIN client_balance_changes USING (client_id)
    WHERE day <= last_day(month_start)
    GROUP BY client_id, month_start, invoice_id
)
SELECT client_id, month_start, coalesce(sum(at_start), 0)::DECIMAL(28, 2) AS opening,
    coalesce(sum(first_balance), 0)::DECIMAL(28, 2) AS placed, coalesce(sum(up), 0)::DECIMAL(28, 2) AS raised,
    coalesce(sum(down), 0)::DECIMAL(28, 2) AS reduced, sum(at_end)::DECIMAL(28, 2) AS closing,
    count(*) FILTER (at_end > 0) AS open_invoices
FROM standings
GROUP BY client_id, month_start

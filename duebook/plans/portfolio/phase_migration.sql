SELECT client_id, fase AS from_fase, coalesce(label, '') AS to_fase, count(*) AS invoices,
    sum(actual_capital_total)::DECIMAL(28, 2) AS open_capital
FROM cleaned_invoices
LEFT JOIN phase_ranges ON last_day($as_of + INTERVAL 1 MONTH) - data_vencimento BETWEEN first_day AND last_day
WHERE actual_capital_total > 0
GROUP BY ALL

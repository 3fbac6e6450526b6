SELECT client_id, date_trunc('month', competencia)::DATE AS accrual_month, count(*) AS invoices,
    count(*) FILTER (status_pagamento = 'PAGO TOTAL') AS paid_in_full,
    count(*) FILTER (status_pagamento = 'PAGO PARCIAL') AS paid_in_part,
    coalesce(sum(original_capital_total) FILTER (original_capital_total > 0), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(valor_pago) FILTER (original_capital_total > 0 AND valor_pago > 0), 0)::DECIMAL(28, 2) AS recovered,
    recovered / nullif(billed, 0) AS recovery_rate
FROM cleaned_invoices
GROUP BY client_id, accrual_month

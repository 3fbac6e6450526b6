WITH outcomes AS (
    SELECT client_id, date_trunc('month', competencia_description)::DATE AS accrual_month, due_outcome AS outcome,
        count(*) AS invoices, count(*) FILTER (vencimento_original <> vencimento_description) AS moved
    FROM described_invoices
    GROUP BY ALL
)
SELECT *, invoices / sum(invoices) OVER (PARTITION BY client_id, accrual_month) AS share FROM outcomes

WITH earning AS (
    SELECT client_id, case_id, sum(valor_comissao)::DECIMAL(28, 2) AS commission
    FROM commission_all_clients
    GROUP BY ALL
    HAVING commission > 0
)
SELECT client_id, (row_number() OVER best_first)::INTEGER AS place, case_id, commission,
    commission / sum(commission) OVER client AS share,
    sum(commission) OVER best_first / sum(commission) OVER client AS running_share
FROM earning
WINDOW client AS (PARTITION BY client_id), best_first AS (PARTITION BY client_id ORDER BY commission DESC, case_id)
QUALIFY place <= 20

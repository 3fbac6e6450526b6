WITH earning AS (
    SELECT client_id, case_id, invoice_id, sum(valor_comissao)::DECIMAL(28, 2) AS commission
    FROM commission_all_clients
    GROUP BY ALL
    HAVING commission > 0
), laid_out AS (
    SELECT *, sum(commission) OVER (PARTITION BY client_id ORDER BY invoice_id) AS so_far,
        sum(commission) OVER (PARTITION BY client_id) AS total
    FROM earning
)
SELECT client_id, case_id, invoice_id, commission,
    len([k FOR k IN range(1, 101)
         IF (2 * k - 1) * total > 200 * (so_far - commission) AND (2 * k - 1) * total <= 200 * so_far])::INTEGER AS hits
FROM laid_out
WHERE hits > 0

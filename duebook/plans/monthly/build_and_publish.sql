SELECT strftime($as_of, '%m/%Y') AS mes_ref, count(*) AS report_rows,
    coalesce(sum(valor_comissao), 0)::DECIMAL(28, 2) AS total_commission
FROM commission_fact

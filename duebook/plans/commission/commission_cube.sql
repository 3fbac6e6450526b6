SELECT grouping(client_id, fase, documento_tipo, status_pagamento)::INTEGER AS left_out,
    client_id, fase, documento_tipo, status_pagamento, count(*) AS fact_rows, count(DISTINCT case_id) AS cases,
    coalesce(sum(payed_capital_proporcional), 0)::DECIMAL(28, 2) AS credited,
    coalesce(sum(valor_comissao), 0)::DECIMAL(28, 2) AS commission
FROM commission_all_clients
GROUP BY CUBE (client_id, fase, documento_tipo, status_pagamento)
HAVING count(*) > 0

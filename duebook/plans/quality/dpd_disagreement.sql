SELECT client_id,
    if(data_vencimento IS NOT NULL, 'due_date',
       if(dpd_invoice IS NOT NULL, 'description', if(live_dpd IS NOT NULL, 'live', 'none'))) AS dpd_source,
    count(*) AS invoices,
    count(dpd_invoice) AS with_text, avg(abs(dpd_final::BIGINT - dpd_invoice)) AS text_gap,
    count(live_dpd) AS with_live, avg(abs(dpd_final::BIGINT - live_dpd)) AS live_gap,
    count(*) FILTER (dpd_final > 0 AND fase = '') AS unlabelled
FROM cleaned_invoices
GROUP BY ALL

WITH covered AS (
    SELECT client_id,
        unnest(generate_series(greatest(dpd_on_payment_day_from, 1), least(dpd_on_payment_day_to, 99999))) AS dpd
    FROM commission_by_dpd
    WHERE $as_of BETWEEN date_from AND date_to AND dpd_on_payment_day_from <= dpd_on_payment_day_to
), every_day AS (
    SELECT client_id, unnest(generate_series(1, 99999)) AS dpd
    FROM (SELECT DISTINCT client_id FROM collection_case WHERE client_id IS NOT NULL)
), faulty AS (
    SELECT client_id, dpd, if(count(covered.dpd) = 0, 'gap', 'overlap') AS problem
    FROM every_day LEFT JOIN covered USING (client_id, dpd)
    GROUP BY client_id, dpd
    HAVING count(covered.dpd) <> 1
), runs AS (
    SELECT *, dpd - row_number() OVER (PARTITION BY client_id, problem ORDER BY dpd) AS run FROM faulty
)
SELECT r.client_id, min(dpd)::INTEGER AS dpd_from, max(dpd)::INTEGER AS dpd_to, problem, count(invoice_id) AS invoices
FROM runs r LEFT JOIN cleaned_invoices i ON i.client_id = r.client_id AND dpd_final = dpd
GROUP BY r.client_id, problem, run

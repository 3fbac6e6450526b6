SELECT client_id, case_id, contact_date, promise_date, promise_capital, count(*) OVER one_case AS promises,
    promise_date IS DISTINCT FROM max(promise_date) OVER one_case
        OR promise_capital IS DISTINCT FROM max(promise_capital) OVER one_case AS mixed
FROM (SELECT DISTINCT * FROM promise WHERE client_id IS NOT NULL AND case_id IS NOT NULL)
WINDOW one_case AS (PARTITION BY client_id, case_id)
QUALIFY 1 = row_number() OVER (
    one_case ORDER BY contact_date DESC NULLS LAST, promise_date DESC NULLS LAST, promise_capital DESC NULLS LAST)

-- Every invoice with the fields of its description, its parsed dates and the client of its case.
WITH tails AS (
    SELECT *,
        coalesce(description[nullif(strpos(description, 'NN:'), 0) + 3:],
                 description[nullif(strpos(description, 'Titulo:'), 0) + 7:]) AS title_tail,
        description[nullif(strpos(description, 'Competencia:'), 0) + 12:][:50] AS accrual_tail,
        description[nullif(strpos(description, 'Vencimento:'), 0) + 11:][:50] AS due_tail,
        description[nullif(strpos(description, 'DPD:'), 0) + 4:][:20] AS dpd_tail
    FROM invoice
), texts AS (
    SELECT invoice_id, case_id, invoice_number, update_date::DATE AS update_date, description,
        original_capital AS invoice_original_capital, actual_capital AS invoice_actual_capital,
        trim(regexp_extract(title_tail, '^[^\n]*'), ' ') AS codigo_titulo,
        trim(regexp_extract(accrual_tail, '^[^\r\n]*'), ' ') AS competencia_raw,
        trim(regexp_extract(due_tail, '^[^\r\n]*'), ' ') AS vencimento_raw,
        TRY_CAST(regexp_extract(regexp_extract(dpd_tail, '^ *([0-9-]*)', 1), '^-?[0-9]+$') AS INTEGER) AS dpd_invoice
    FROM tails
), readings AS (
    -- Accrual and due text as written, then both with day and month exchanged.
    SELECT *,
        coalesce(vencimento_raw[4:5] <> competencia_raw[4:5], false) AS months_differ,
        [CASE WHEN regexp_full_match(t, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND t NOT LIKE '%.0000'
              THEN try_strptime(t, '%d.%m.%Y')::DATE END
         FOR t IN [competencia_raw, vencimento_raw]
                  || [r[4:5] || '.' || r[1:2] || '.' || r[7:10] FOR r IN [competencia_raw, vencimento_raw]]] AS dates
    FROM texts
)
SELECT readings.* EXCLUDE (dates),
    dates[1] AS competencia_description,
    dates[2] AS vencimento_original,
    coalesce(if(months_differ, dates[4], dates[2]), dates[3]) AS vencimento_description,
    CASE WHEN months_differ AND dates[4] IS NOT NULL THEN 'swapped'
         WHEN NOT months_differ AND dates[2] IS NOT NULL THEN 'as_written'
         WHEN dates[3] IS NOT NULL THEN 'from_accrual'
         ELSE 'none' END AS due_outcome,
    c.client_id, c.ref_number, c.client_ref_number, c.case_id IS NOT NULL AS case_known
FROM readings LEFT JOIN collection_case c USING (case_id)

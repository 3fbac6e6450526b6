WITH cells AS (
    SELECT 'collection_case' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM collection_case
    UNION ALL SELECT 'invoice', [UNPACK(COLUMNS(*)::VARCHAR)] FROM invoice
    UNION ALL SELECT 'case_attribute', [UNPACK(COLUMNS(*)::VARCHAR)] FROM case_attribute
    UNION ALL SELECT 'debtor', [UNPACK(COLUMNS(*)::VARCHAR)] FROM debtor
    UNION ALL SELECT 'persons', [UNPACK(COLUMNS(*)::VARCHAR)] FROM persons
    UNION ALL SELECT 'payment', [UNPACK(COLUMNS(*)::VARCHAR)] FROM payment
    UNION ALL SELECT 'promise', [UNPACK(COLUMNS(*)::VARCHAR)] FROM promise
    UNION ALL SELECT 'commission_by_dpd', [UNPACK(COLUMNS(*)::VARCHAR)] FROM commission_by_dpd
)
SELECT table_name, count(c.cells) AS row_count, count(DISTINCT c.cells) AS distinct_rows,
    count(*) FILTER (list_count(c.cells) < len(c.cells)) AS rows_with_null
FROM unnest(['collection_case', 'invoice', 'case_attribute', 'debtor', 'persons', 'payment', 'promise',
             'commission_by_dpd']) AS sources(table_name)
LEFT JOIN cells c USING (table_name)
GROUP BY table_name

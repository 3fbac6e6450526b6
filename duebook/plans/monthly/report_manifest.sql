WITH lines AS (SELECT case_id, row_number() OVER (ORDER BY case_id) AS line FROM commission_fact), files AS (
    SELECT 'detail' AS report, (line - 1) // 500 + 1 AS number, min(line) AS first_row, count(*) AS row_count,
        min(case_id) AS first_case_id, max(case_id) AS last_case_id
    FROM lines
    GROUP BY number
    UNION ALL SELECT 'detail', 1, 1, 0, NULL, NULL WHERE NOT EXISTS (SELECT * FROM lines)
    UNION ALL SELECT 'summary', 1, 1, count(*), NULL, NULL FROM phase_summary_report
)
SELECT report, number::INTEGER AS file_no, strftime($as_of, '%m/%Y') AS mes_ref, * EXCLUDE (report, number) FROM files

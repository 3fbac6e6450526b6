WITH orphans AS (
    SELECT 'invoice.case_id' AS link, case_id AS missing_id FROM invoice ANTI JOIN collection_case USING (case_id)
    UNION ALL SELECT 'case_attribute.case_id', case_id FROM case_attribute ANTI JOIN collection_case USING (case_id)
    UNION ALL SELECT 'payment.case_id', case_id FROM payment ANTI JOIN collection_case USING (case_id)
    UNION ALL SELECT 'promise.case_id', case_id FROM promise ANTI JOIN collection_case USING (case_id)
    UNION ALL SELECT 'collection_case.debtor_id', debtor_id FROM collection_case ANTI JOIN debtor USING (debtor_id)
    UNION ALL SELECT 'debtor.persons_id', persons_id FROM debtor ANTI JOIN persons USING (persons_id)
    UNION ALL
    SELECT 'collection_case.client_id', client_id FROM collection_case ANTI JOIN commission_by_dpd USING (client_id)
)
SELECT *, count(*) AS referring_rows FROM orphans GROUP BY ALL

SELECT 'staging' AS layer, 'client_cases' AS table_name, count(*) AS row_count FROM client_cases
UNION ALL SELECT 'staging', 'invoice_fields', count(*) FROM invoice_fields
UNION ALL SELECT 'intermediate', 'invoice_due_repair', count(*) FROM invoice_due_repair
UNION ALL SELECT 'intermediate', 'invoice_title_dedup', count(*) FROM invoice_title_dedup
UNION ALL SELECT 'intermediate', 'debtor_documents', count(*) FROM debtor_documents
UNION ALL SELECT 'intermediate', 'case_promises', count(*) FROM case_promises
UNION ALL SELECT 'intermediate', 'active_commission_bands', count(*) FROM active_commission_bands
UNION ALL SELECT 'intermediate', 'month_payments', count(*) FROM month_payments
UNION ALL SELECT 'intermediate', 'invoice_rollup', count(*) FROM invoice_rollup
UNION ALL SELECT 'intermediate', 'daily_paid_totals', count(*) FROM daily_paid_totals
UNION ALL SELECT 'intermediate', 'payment_invoice_match', count(*) FROM payment_invoice_match
UNION ALL SELECT 'marts', 'commission_fact', count(*) FROM commission_fact

SELECT invoice_id, case_id, coalesce(codigo_titulo, '') = '' AS no_title, competencia_description IS NULL AS no_accrual,
    vencimento_description IS NULL AS no_due, due_outcome = 'from_accrual' AS due_guessed, dpd_invoice IS NULL AS no_dpd
FROM described_invoices
WHERE no_title OR no_accrual OR no_due OR due_guessed OR no_dpd

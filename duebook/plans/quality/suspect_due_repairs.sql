SELECT client_id, invoice_id, vencimento_original, data_vencimento,
    (data_vencimento - vencimento_original)::INTEGER AS shift_days, coalesce(label, '') AS fase_as_written, fase,
    fase_as_written <> fase AS phase_changed
FROM cleaned_invoices LEFT JOIN phase_ranges ON $as_of - vencimento_original BETWEEN first_day AND last_day
WHERE date_diff('month', competencia, vencimento_original) = 1 AND data_vencimento <> vencimento_original

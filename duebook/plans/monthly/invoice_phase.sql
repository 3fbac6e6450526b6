SELECT invoice_id, days_late, fase FROM cleaned_invoices WHERE client_id = $client_id

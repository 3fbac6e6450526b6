WITH billing AS (
    SELECT case_id, count(*) AS invoices, sum(original_capital) AS billed, sum(actual_capital) AS balance
    FROM invoice GROUP BY case_id
), cash AS (
    SELECT case_id, count(*) AS postings, sum(payed_capital) AS posted, max(payment_date) AS last_payment_date
    FROM payment GROUP BY case_id
), contacts AS (
    SELECT case_id, count(*) AS promises, max(contact_date) AS last_contact_date FROM promise GROUP BY case_id
), live AS (
    SELECT case_id, max(live_dpd) AS live_dpd FROM live_dpd_values GROUP BY case_id
)
SELECT case_id, client_id, coalesce(invoices, 0) AS invoices, coalesce(billed, 0)::DECIMAL(28, 2) AS billed,
    coalesce(balance, 0)::DECIMAL(28, 2) AS balance, coalesce(postings, 0) AS postings,
    coalesce(posted, 0)::DECIMAL(28, 2) AS posted, last_payment_date, coalesce(promises, 0) AS promises,
    last_contact_date, live_dpd
FROM collection_case
LEFT JOIN billing USING (case_id) LEFT JOIN cash USING (case_id)
LEFT JOIN contacts USING (case_id) LEFT JOIN live USING (case_id)

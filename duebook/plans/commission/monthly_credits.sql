-- The credit and commission of every invoice, as it then stood, in each month in which it is matched to a payment:
-- as billed from the postings known on the month's as-of date, and as earned once late postings have replaced them.
WITH postings AS (
    SELECT *, false AS is_latest FROM payment UNION ALL BY NAME SELECT *, true AS is_latest FROM payment_ledger_upsert
), dated AS (
    SELECT *, least(last_day(payment_date), $as_of) AS billed_on,
        max(payment_insert_date) OVER (PARTITION BY payment_id) AS last_posted
    FROM postings
), runs AS (
    SELECT *, 'billed' AS run FROM dated WHERE NOT is_latest AND (payment_insert_date > billed_on) IS NOT TRUE
    UNION ALL
    SELECT *, 'earned' FROM dated WHERE is_latest = ((last_posted > billed_on) IS TRUE)
), positions AS (
    SELECT case_id, billed_on, run, payment_id, payed_capital,
        row_number() OVER (
            PARTITION BY case_id, billed_on, run ORDER BY payment_date, payment_id, payed_capital NULLS FIRST
        ) AS position
    FROM runs
    WHERE payment_date <= last_day($as_of)
), balances AS (
    SELECT invoice_id, billed_on, balance, changed_at::DATE AS changed_on
    FROM balance_change JOIN (SELECT DISTINCT billed_on FROM positions) ON changed_at::DATE <= billed_on
    QUALIFY 1 = row_number() OVER (PARTITION BY invoice_id, billed_on ORDER BY changed_at DESC, change_id DESC)
), winners AS (
    SELECT * FROM staged_invoices JOIN balances USING (invoice_id)
    QUALIFY coalesce(codigo_titulo, '') = '' OR 1 = row_number() OVER (
        PARTITION BY case_id, billed_on, codigo_titulo
        ORDER BY dpd_invoice DESC NULLS LAST, invoice_id, live_dpd DESC NULLS LAST)
), paid AS (
    SELECT billed_on, client_id, case_id, invoice_id, invoice_number, changed_on,
        sum(invoice_original_capital::DECIMAL(28, 2) - balance)::DECIMAL(28, 2) AS valor_pago,
        max(coalesce((billed_on - vencimento_description)::INTEGER, dpd_invoice, live_dpd)) AS dpd_final
    FROM winners
    GROUP BY ALL
    HAVING valor_pago > 0
), slots AS (
    SELECT *, sum(valor_pago) OVER (PARTITION BY case_id, billed_on, changed_on) AS day_total,
        row_number() OVER (PARTITION BY case_id, billed_on ORDER BY invoice_number NULLS FIRST, invoice_id) AS position
    FROM paid
), shares AS (
    SELECT *, (abs(payed_capital) * 100::HUGEINT)::HUGEINT * (valor_pago * 100)::HUGEINT AS dividend,
        (day_total * 100)::HUGEINT AS divisor,
        sign(payed_capital) * (dividend // divisor + (2 * (dividend % divisor) >= divisor)::INTEGER) * 0.01 AS share
    FROM slots JOIN positions USING (case_id, billed_on, position)
)
SELECT run, billed_on, s.client_id, case_id, invoice_id, payment_id, valor_pago, dpd_final,
    share::DECIMAL(28, 2) AS credited, sum(round(share * commission_rate, 2))::DECIMAL(28, 2) AS commission
FROM shares s LEFT JOIN commission_by_dpd b
    ON b.client_id = s.client_id AND billed_on BETWEEN date_from AND date_to
    AND dpd_final BETWEEN dpd_on_payment_day_from AND dpd_on_payment_day_to
GROUP BY ALL

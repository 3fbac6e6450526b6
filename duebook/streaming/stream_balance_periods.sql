WITH instants AS (
    SELECT * FROM balance_change
    WHERE invoice_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY invoice_id, changed_at)
), starts AS (
    SELECT * FROM instants
    WINDOW history AS (PARTITION BY invoice_id ORDER BY changed_at)
    QUALIFY row_number() OVER history = 1 OR balance IS DISTINCT FROM lag(balance) OVER history
)
SELECT invoice_id, (row_number() OVER periods)::INTEGER AS version, changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to, balance
FROM starts
WINDOW periods AS (PARTITION BY invoice_id ORDER BY changed_at)

-- The column-wise maxima of the promises of every client and case.
SELECT client_id, case_id, max(COLUMNS(['promise_date', 'promise_capital', 'contact_date'])), count(*) AS promise_rows
FROM promise
GROUP BY client_id, case_id

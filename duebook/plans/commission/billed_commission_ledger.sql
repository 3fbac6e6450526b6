SELECT * EXCLUDE (run) FROM monthly_credits WHERE run = 'billed' AND billed_on = last_day(billed_on)

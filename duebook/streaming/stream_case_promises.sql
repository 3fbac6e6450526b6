SELECT * FROM promises_per_case

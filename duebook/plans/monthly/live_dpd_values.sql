-- Every live days-past-due row with the number read from it.
SELECT case_id, case_attribute_value,
    TRY_CAST(regexp_extract(case_attribute_value, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS live_dpd
FROM case_attribute
WHERE case_attribute_type_id = $attribute_type

SELECT coalesce(
    if(typeof(COLUMNS(*)) = 'DATE', regexp_replace(COLUMNS(*)::VARCHAR, '(....)-(..)-(..)', '\3/\2/\1'),
       COLUMNS(*)::VARCHAR),
    '')
FROM commission_fact

-- The phases with their inclusive ranges of days and their labels.
SELECT coalesce(lag(last_day) OVER (ORDER BY last_day), 0) + 1 AS first_day, last_day,
    format('{} - {} A {} | {}%', chr(64 + (row_number() OVER (ORDER BY last_day))::INTEGER),
           first_day, last_day, percent) AS label
FROM (SELECT unnest([30, 60, 90, 120, 180, 240, 270, 300, 330, 360, 540, 720, 1440, 1800, 99999]) AS last_day,
             unnest([6, 11, 13, 15, 18, 20, 21, 22, 24, 28, 30, 35, 40, 40, 40]) AS percent)

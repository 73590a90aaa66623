-- Every date text that has a declared layout, names a real moment and lies in the accepted years, with that moment.
-- uses: raw_rows
SELECT text, moment
FROM (
    SELECT text, try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) AS moment
    FROM (SELECT DISTINCT unnest([order_date, expected_delivery, actual_delivery]) AS text FROM raw_rows)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
)
WHERE year(moment) BETWEEN 1678 AND 2261

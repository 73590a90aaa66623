-- uses: date_bounds
SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM date_bounds

-- uses: date_spine
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id, date, year(date)::INT AS year, 'Q' || quarter(date) AS quarter,
       month(date)::INT AS month, monthname(date) AS month_name, week(date)::INT AS week, day(date)::INT AS day,
       dayname(date) AS day_name
FROM date_spine

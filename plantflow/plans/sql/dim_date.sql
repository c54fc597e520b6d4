SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       (dayofweek(date) + 1)::INT AS weekday_num
FROM gold_dates

WITH days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT strftime(d, '%Y%m%d') AS date_key_id, d AS date, year(d)::INT AS year,
       month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
       dayname(d) AS day_of_week, isodow(d)::INT AS day_of_week_number,
       isodow(d) >= 6 AS is_weekend, count(city_id) AS readings, count(DISTINCT city_id) AS cities
FROM days LEFT JOIN readings ON readings.day = d
GROUP BY d

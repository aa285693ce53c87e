SELECT date_key_id, count(*) AS fact_rows, count(*) FILTER (is_forecast) AS forecast_rows,
       count(*) FILTER (NOT is_forecast)
           - count(DISTINCT (city_id, time_id)) FILTER (NOT is_forecast) AS surplus_rows,
       count(*) FILTER (time_id NOT BETWEEN 1 AND 24) AS bad_slot_rows,
       count(*) FILTER (city_id NOT IN (SELECT city_id FROM listed)) AS unlisted_rows,
       count(*) FILTER (forecast_flag NOT IN ('True', 'False')) AS odd_flag_rows
FROM stored_hours
GROUP BY date_key_id

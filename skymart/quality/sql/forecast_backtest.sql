SELECT a.city_id, a.lead_hours, count(*) AS pairs, avg(abs(a.day_mean_so_far - b.temp)) AS mae,
       sqrt(avg((a.day_mean_so_far - b.temp) ** 2)) AS rmse,
       avg(abs(a.temp - b.temp)) AS persistence_mae
FROM (SELECT *, unnest(range(1, 6))::INT AS lead_hours FROM hourly_temps) a
JOIN hourly_temps b ON b.city_id = a.city_id AND b.hour = a.hour + a.lead_hours
GROUP BY ALL

-- Days between the first and last sale date without any sale.
SELECT CAST(d AS DATE) AS full_date, dayname(d) AS weekday
FROM (SELECT unnest(generate_series(MIN(dd.full_date), MAX(dd.full_date), INTERVAL 1 DAY)) AS d
      FROM prior_sales_fact f JOIN prior_date_dim dd ON f.date_id = dd.date_id) g
WHERE CAST(d AS DATE) NOT IN (SELECT dd.full_date FROM prior_sales_fact f JOIN prior_date_dim dd ON f.date_id = dd.date_id
                              WHERE dd.full_date IS NOT NULL)

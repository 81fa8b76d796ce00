-- Calendar attributes of each landed sale date.
SELECT "date" AS full_date, CAST(day("date") AS INTEGER) AS day, CAST(month("date") AS INTEGER) AS month,
       CAST(year("date") AS INTEGER) AS year, dayname("date") AS weekday, COUNT(*) AS "rows"
FROM raw_typed_landing WHERE "date" IS NOT NULL
GROUP BY "date"

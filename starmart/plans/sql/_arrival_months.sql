-- UTC months in which a file with landed rows arrived.
SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', arrived_at)) AS DATE) AS as_of_month FROM _feed_rows

-- uses: deliveries
SELECT cnpj, campaign_type, date_trunc('hour', changed_at) AS hour_start, count(*) AS n_events,
       count(*) FILTER (op = 'create') AS n_created, count(*) FILTER (status = 'sent') AS n_sent,
       count(*) FILTER (status = 'delivered') AS n_delivered, count(*) FILTER (status = 'failed') AS n_failed
FROM (SELECT DISTINCT * FROM deliveries WHERE outcome = 'recorded')
GROUP BY ALL

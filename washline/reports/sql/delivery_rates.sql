-- uses: messages
SELECT cnpj, campaign_type, day AS send_day, count(*) AS n_messages,
       count(*) FILTER (outcome = 'delivered') AS n_delivered, count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'open') AS n_open,
       count(*) FILTER (outcome = 'delivered' AND ever_failed) AS n_recovered,
       n_delivered / n_messages AS delivery_rate
FROM messages
WHERE sent_at IS NOT NULL
GROUP BY cnpj, campaign_type, day

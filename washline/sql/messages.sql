-- One row per message id, with its first try and its outcome.
-- uses: history
SELECT cnpj, campaign_type, message_id, min(sent_at) AS sent_at, min(day) AS day,
       min(phone) FILTER (phone <> '') AS phone,
       count(*) FILTER (status = 'failed') > 0 AS ever_failed,
       CASE WHEN bool_or(status = 'delivered') THEN 'delivered'
            WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'open' END AS outcome
FROM history
WHERE message_id IS NOT NULL
GROUP BY cnpj, campaign_type, message_id

-- uses: deliveries
SELECT cnpj, campaign_type, message_id, min(changed_at) FILTER (op = 'create') AS opened_at,
       min(changed_at) FILTER (op = 'delete' OR status IN ('delivered', 'failed')) AS resolved_at
FROM deliveries
WHERE is_message
GROUP BY cnpj, campaign_type, message_id
HAVING opened_at + INTERVAL 24 HOUR <= TIMESTAMP '2025-03-15 09:30:00'
   AND (resolved_at IS NULL OR resolved_at > opened_at + INTERVAL 24 HOUR)

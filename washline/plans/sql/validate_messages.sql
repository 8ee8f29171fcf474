-- uses: deliveries
SELECT event_id, op, cnpj, campaign_type, message_id,
       CASE WHEN op = 'update' THEN 'no_sent_at' WHEN customer_id IS NULL OR customer_id = '' THEN 'no_customer'
            WHEN sent_at IS NULL THEN 'no_sent_at' ELSE 'no_status' END AS reject_reason,
       count(*) AS n_deliveries
FROM deliveries
WHERE outcome = 'rejected'
GROUP BY ALL

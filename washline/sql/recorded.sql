-- The history row of every delivery that earns one.
-- uses: deliveries
SELECT event_id, cnpj, customer_id, campaign_type, sent_at, status,
       if(op = 'update', old_status, NULL) AS previous_status,
       coalesce(content, '') AS message_content, coalesce(phone, '') AS phone,
       if(op = 'create', received_at, NULL) AS created_at, if(op = 'update', received_at, NULL) AS updated_at,
       message_id, if(op = 'create', 'cloud-function', 'status-update') AS source
FROM deliveries
WHERE outcome = 'recorded'

-- uses: deliveries
SELECT event_id, op, cnpj, campaign_type, message_id, customer_id, sent_at,
       old_status AS previous_status, status, changed_at
FROM deliveries WHERE is_message AND op = 'update' AND old_status IS DISTINCT FROM status

-- uses: deliveries
SELECT cnpj, campaign_type, message_id, customer_id, sent_at, status, content, phone, event_id, changed_at
FROM deliveries
WHERE is_message AND op IN ('create', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, event_id DESC) = 1 AND op <> 'delete'

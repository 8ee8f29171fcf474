-- The stored targets, flat and with zone-less UTC times.
SELECT tenant_id, campaign_type, customer_id, name, phone, data.*,
       make_timestamp(epoch_us(created_at)) AS created_at, status, attempts
FROM stored_targets

-- uses: deliveries, validate_messages
WITH witnesses AS (
    SELECT path, nullif(document.customer_id, '') AS customer_id, make_timestamp(epoch_us(document.sent_at)) AS sent_at
    FROM (SELECT path, unnest([f.before, f.after]) AS document FROM message_feed f)),
repaired AS (
    SELECT DISTINCT event_id, status,
           coalesce(nullif(d.customer_id, ''),
                    (SELECT min(w.customer_id) FROM witnesses w WHERE w.path = d.path
                     HAVING count(DISTINCT w.customer_id) = 1),
                    d.customer_id) AS customer_id,
           coalesce(d.sent_at, (SELECT min(w.sent_at) FROM witnesses w WHERE w.path = d.path
                                HAVING count(DISTINCT w.sent_at) = 1)) AS sent_at
    FROM deliveries d)
SELECT event_id, op, cnpj, campaign_type, message_id, reject_reason, customer_id, sent_at, status,
       coalesce(sent_at IS NOT NULL AND (op = 'update' OR (customer_id <> '' AND status <> '')), false) AS recovered
FROM validate_messages JOIN repaired USING (event_id)

-- Feed rows with zone-less UTC times, the parts of the path, and what the history does with each.
SELECT *,
       CASE WHEN NOT is_message OR op NOT IN ('create', 'update') THEN 'ignored'
            WHEN op = 'update' AND old_status IS NOT DISTINCT FROM status THEN 'unchanged'
            WHEN sent_at IS NOT NULL AND (op = 'update' OR (customer_id <> '' AND status <> '')) THEN 'recorded'
            ELSE 'rejected' END AS outcome
FROM (SELECT event_id, op, path,
             regexp_full_match(path, 'users/[^/]+/campaigns/[^/]+/messages/[^/]+') AS is_message,
             split_part(path, '/', 2) AS cnpj, split_part(path, '/', 4) AS campaign_type,
             split_part(path, '/', 6) AS message_id,
             f.before.status AS old_status, f.after.status AS status, f.after.customer_id AS customer_id,
             f.after.content AS content, f.after.phone AS phone, make_timestamp(epoch_us(f.after.sent_at)) AS sent_at,
             make_timestamp(epoch_us(changed_at)) AS changed_at, make_timestamp(epoch_us(received_at)) AS received_at
      FROM message_feed f)

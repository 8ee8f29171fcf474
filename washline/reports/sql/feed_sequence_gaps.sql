-- uses: deliveries
SELECT event_id, cnpj, campaign_type, message_id,
       if(previous_event_id IS NULL, 'no_create', 'broken_chain') AS problem,
       previous_event_id, expected_status, old_status AS found_status
FROM (SELECT *, lag(event_id) OVER in_order AS previous_event_id, lag(status) OVER in_order AS expected_status
      FROM (SELECT DISTINCT * FROM deliveries WHERE is_message)
      WINDOW in_order AS (PARTITION BY path ORDER BY changed_at, event_id))
WHERE if(previous_event_id IS NULL, op <> 'create', old_status IS DISTINCT FROM expected_status)

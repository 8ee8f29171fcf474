-- uses: history
WITH numbered AS (
    SELECT cnpj, campaign_type, message_id, status, coalesce(updated_at, created_at) AS valid_from,
           row_number() OVER in_order AS position, lag(status) OVER in_order AS status_before
    FROM history
    WHERE message_id IS NOT NULL AND coalesce(updated_at, created_at) IS NOT NULL
    WINDOW in_order AS (PARTITION BY cnpj, campaign_type, message_id
                        ORDER BY coalesce(updated_at, created_at), status NULLS FIRST)
)
SELECT cnpj, campaign_type, message_id, (row_number() OVER periods)::INT AS seq, status, valid_from,
       lead(valid_from) OVER periods AS valid_to
FROM numbered
WHERE position = 1 OR status IS DISTINCT FROM status_before
WINDOW periods AS (PARTITION BY cnpj, campaign_type, message_id ORDER BY position)

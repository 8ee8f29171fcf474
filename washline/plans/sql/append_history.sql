-- uses: recorded, history
SELECT * FROM recorded r
WHERE NOT EXISTS (SELECT 1 FROM history h
                  WHERE h.cnpj = r.cnpj AND h.campaign_type = r.campaign_type AND h.message_id = r.message_id
                    AND h.source = r.source AND h.sent_at = r.sent_at AND h.status IS NOT DISTINCT FROM r.status
                    AND h.previous_status IS NOT DISTINCT FROM r.previous_status)
QUALIFY row_number() OVER (
    PARTITION BY cnpj, campaign_type, message_id, source, sent_at, status, previous_status ORDER BY event_id) = 1

-- uses: history
SELECT cnpj, customer_id, campaign_type, sent_at, status, previous_status, message_content, phone,
       min(created_at) AS created_at, min(updated_at) AS updated_at, message_id, source, count(*) AS n_copies
FROM history
GROUP BY ALL

-- History rows, flat, with zone-less UTC times and the business day of the send.
SELECT *, timezone('America/Sao_Paulo', timezone('UTC', sent_at))::DATE AS day
FROM (SELECT cnpj, customer_id, campaign_type, make_timestamp(epoch_us(sent_at)) AS sent_at,
             status, previous_status, message_content, phone,
             make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(updated_at)) AS updated_at,
             metadata.message_id AS message_id, metadata.source AS source
      FROM message_history)

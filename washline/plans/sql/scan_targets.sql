-- uses: earlier_targets
SELECT tenant_id, campaign_type, count(*) AS n_targets,
       count(*) FILTER (status = 'pending') AS n_pending, count(*) FILTER (status = 'sent') AS n_sent,
       count(*) FILTER (status = 'delivered') AS n_delivered, count(*) FILTER (status = 'failed') AS n_failed,
       n_targets - n_pending - n_sent - n_delivered - n_failed AS n_other,
       sum(coalesce(attempts, 0))::BIGINT AS total_attempts, max(created_at) AS published_at,
       (DATE '2025-03-15' - timezone('America/Sao_Paulo', timezone('UTC', published_at))::DATE)::INT AS age_days
FROM earlier_targets
GROUP BY tenant_id, campaign_type

-- uses: history
SELECT *, n_messages / sum(n_messages) OVER (PARTITION BY cnpj, campaign_type, from_status) AS share,
       (from_status, to_status) IN (('sent', 'pending'), ('delivered', 'pending'), ('delivered', 'sent')) AS backwards
FROM (SELECT cnpj, campaign_type, coalesce(previous_status, '') AS from_status, coalesce(status, '') AS to_status,
             count(DISTINCT message_id) AS n_messages
      FROM history
      WHERE source = 'status-update' AND message_id IS NOT NULL
      GROUP BY ALL)

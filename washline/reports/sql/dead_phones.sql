-- uses: messages
SELECT cnpj, phone, count(*) AS n_failed, min(sent_at) AS failing_since, last_delivered_at
FROM (SELECT *, max(if(outcome = 'delivered', sent_at, NULL)) OVER (PARTITION BY cnpj, phone) AS last_delivered_at
      FROM messages
      WHERE sent_at IS NOT NULL AND phone IS NOT NULL)
WHERE outcome = 'failed' AND coalesce(sent_at > last_delivered_at, true)
GROUP BY ALL
HAVING count(*) >= 2

-- uses: sends
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cnpj, campaign_type, customer_id ORDER BY sent_at) AS position
    FROM sends WHERE campaign_type IN ('reactivation', 'loyalty')
), walked AS (
    SELECT cnpj, campaign_type, customer_id, position, sent_at, sent_at AS allowed_at, day AS allowed_day
    FROM numbered WHERE position = 1
    UNION ALL
    SELECT n.cnpj, n.campaign_type, n.customer_id, n.position, n.sent_at,
           if(n.day - w.allowed_day > 30, n.sent_at, w.allowed_at), if(n.day - w.allowed_day > 30, n.day, w.allowed_day)
    FROM walked w
    JOIN numbered n ON n.cnpj = w.cnpj AND n.campaign_type = w.campaign_type AND n.customer_id = w.customer_id
                   AND n.position = w.position + 1
)
SELECT cnpj, campaign_type, customer_id, sent_at, sent_at = allowed_at AS allowed,
       nullif(allowed_at, sent_at) AS blocked_by
FROM walked

-- Each customer row that meets a campaign's own rule today, with its payload and what might stop it.
-- uses: customers, profiles, history, campaigns
SELECT c.cnpj, k.campaign_type, c.customer_id, c.name, c.phone, c.dialled, c.reachable,
       if(k.campaign_type = 'birthday', c.birth_text, NULL) AS birth_date,
       if(k.campaign_type IN ('birthday', 'welcome'), c.registration_text, NULL) AS registration_date,
       strftime(CASE k.campaign_type WHEN 'reactivation' THEN p.last_purchase_ts
                                     WHEN 'loyalty' THEN p.period_last_ts END,
                '%Y-%m-%dT%H:%M:%S.%gZ') AS last_purchase_date,
       if(k.campaign_type = 'reactivation', p.days_since_last_purchase, NULL) AS days_since_last_purchase,
       if(k.campaign_type = 'loyalty', p.purchase_count, NULL) AS purchase_count,
       if(k.campaign_type = 'loyalty', p.total_spent, NULL) AS total_spent,
       k.campaign_type IN ('reactivation', 'loyalty') AND p.recent_voucher AS recent_voucher,
       EXISTS (SELECT 1 FROM history h
               WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id AND h.campaign_type = k.campaign_type
                 AND (k.cooldown IS NULL OR h.day >= DATE '2025-03-15' - k.cooldown)) AS blocked
FROM customers c
LEFT JOIN profiles p ON p.cnpj = c.cnpj AND p.cpf = c.cpf
JOIN campaigns k ON CASE k.campaign_type WHEN 'birthday' THEN strftime(c.birth_ts, '%m-%d') = '03-15'
                                         WHEN 'welcome' THEN c.registration_day = DATE '2025-03-14'
                                         WHEN 'reactivation' THEN p.days_since_last_purchase >= 90
                                         WHEN 'loyalty' THEN p.purchase_count >= 5 END

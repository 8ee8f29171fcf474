-- uses: deliveries
SELECT DISTINCT event_id, d.cnpj AS segment,
       CASE WHEN regexp_full_match(d.cnpj, '[0-9]{14}') THEN 'cnpj'
            WHEN regexp_full_match(d.cnpj, 'CNPJ_[0-9]{14}') THEN 'prefixed'
            WHEN t.cnpj <> '' THEN 'account' ELSE 'unknown' END AS keyed_by,
       CASE keyed_by WHEN 'cnpj' THEN d.cnpj WHEN 'prefixed' THEN d.cnpj[6:] WHEN 'account' THEN t.cnpj END AS cnpj,
       campaign_type, message_id
FROM deliveries d LEFT JOIN tenants t ON t.tenant_id = d.cnpj
WHERE is_message

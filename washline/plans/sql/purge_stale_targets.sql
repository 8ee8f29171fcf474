-- uses: unreplaced
SELECT u.tenant_id, campaign_type, customer_id, status,
       CASE WHEN t.tenant_id IS NULL THEN 'no_config' WHEN t.cnpj IS NULL OR t.cnpj = '' THEN 'no_cnpj'
            ELSE 'empty_audience' END AS reason,
       (DATE '2025-03-15' - timezone('America/Sao_Paulo', timezone('UTC', created_at))::DATE)::INT AS age_days
FROM unreplaced u LEFT JOIN tenants t ON t.tenant_id = u.tenant_id

-- uses: accounts
WITH businesses AS (SELECT cnpj, count(*) AS n FROM shop_customers GROUP BY cnpj)
SELECT t.tenant_id, t.cnpj,
       CASE WHEN t.tenant_id = '' THEN 'missing_id'
            WHEN coalesce(t.cnpj, '') = '' THEN 'no_cnpj'
            WHEN b.n IS NULL THEN 'no_customers'
            WHEN (SELECT count(*) FROM accounts a WHERE a.cnpj = t.cnpj) > 1 THEN 'shared'
            ELSE 'ok' END AS finding,
       if(t.tenant_id <> '' AND t.cnpj <> '', coalesce(b.n, 0), 0) AS n_customer_rows,
       (SELECT min(o.cnpj) FROM businesses o
        WHERE t.tenant_id <> '' AND b.n IS NULL
          AND try_cast(regexp_replace(o.cnpj, '[^0-9]', '', 'g') AS HUGEINT)
              = try_cast(regexp_replace(t.cnpj, '[^0-9]', '', 'g') AS HUGEINT)) AS likely_cnpj
FROM tenants t LEFT JOIN businesses b ON b.cnpj = t.cnpj
UNION ALL
SELECT NULL, cnpj, 'no_account', n, NULL FROM businesses ANTI JOIN accounts USING (cnpj)

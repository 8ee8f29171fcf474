-- The accounts that can run.
SELECT * FROM tenants WHERE tenant_id <> '' AND cnpj <> ''

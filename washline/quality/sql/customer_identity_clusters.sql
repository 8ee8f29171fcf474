-- uses: customers
WITH RECURSIVE held AS (
    SELECT cnpj, id, 'phone ' || dialled AS token FROM customers WHERE reachable AND ltrim(digits, '0') <> ''
    UNION
    SELECT cnpj, id, 'cpf ' || regexp_replace(cpf, '[^0-9]', '', 'g') AS token FROM customers
    WHERE length(token) = 15 AND token <> 'cpf 00000000000'
), reached AS (
    SELECT cnpj, id, id AS other FROM customers WHERE id IS NOT NULL
    UNION
    SELECT r.cnpj, r.id, b.id
    FROM reached r
    JOIN held a ON a.cnpj = r.cnpj AND a.id = r.other
    JOIN held b ON b.cnpj = a.cnpj AND b.token = a.token AND b.id IS NOT NULL
)
SELECT cnpj, id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY ALL

-- uses: customers
SELECT cnpj, id, name, cpf, phone, birth_ts, registered_ts,
       (sum(n) OVER same_id)::BIGINT AS n_rows, count(*) OVER same_id AS n_versions
FROM (SELECT *, count(*) AS n FROM customers WHERE id IS NOT NULL GROUP BY ALL)
WINDOW same_id AS (PARTITION BY cnpj, id)
QUALIFY row_number() OVER (same_id ORDER BY reachable DESC, registered_ts DESC NULLS LAST, name NULLS LAST,
                                            phone NULLS LAST, cpf NULLS LAST, birth_ts NULLS LAST) = 1

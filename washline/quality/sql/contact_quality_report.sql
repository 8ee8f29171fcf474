-- uses: customers
SELECT cnpj, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) - count(id) AS n_no_id,
       count(*) FILTER (NOT reachable) AS n_no_phone,
       count(*) FILTER (cpf IS NULL OR NOT regexp_full_match(cpf, '[0-9]{11}')) AS n_bad_cpf,
       count(*) - count(birth_ts) AS n_no_birth,
       count(*) FILTER (strftime(birth_ts, '%m-%d') = '02-29') AS n_leap_birth,
       count(*) - count(registered_ts) AS n_no_registration,
       count(DISTINCT dialled) FILTER (phone_holders > 1) AS n_shared_phones,
       count(DISTINCT cpf) FILTER (cpf_holders > 1) AS n_shared_cpfs
FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY cnpj, dialled) AS phone_holders,
             count(DISTINCT id) OVER (PARTITION BY cnpj, cpf) AS cpf_holders
      FROM customers)
GROUP BY cnpj

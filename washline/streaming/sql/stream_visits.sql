-- uses: purchases
SELECT cnpj, cpf, min(sold_at) AS visit_start, max(sold_at) AS visit_end, count(*) AS n_purchases,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spent
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cnpj, cpf ORDER BY sold_at) AS visit
      FROM (SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY cnpj, cpf ORDER BY sold_at) + INTERVAL 2 HOUR AS starts
            FROM purchases))
GROUP BY cnpj, cpf, visit

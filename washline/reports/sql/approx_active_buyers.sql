-- uses: purchases
SELECT cnpj, active_day, count(DISTINCT cpf) AS n_active
FROM (SELECT cnpj, cpf, day + unnest(range(90))::INT AS active_day FROM purchases)
WHERE active_day <= DATE '2025-03-15'
GROUP BY ALL

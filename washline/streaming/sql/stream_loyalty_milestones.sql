-- uses: purchases
SELECT cnpj, cpf, min(sold_at) AS first_purchase_at, list(sold_at ORDER BY sold_at)[5] AS qualified_at,
       (list(day ORDER BY sold_at)[5] - min(day))::INT AS days_to_qualify
FROM purchases
WHERE in_period
GROUP BY cnpj, cpf
HAVING count(*) >= 5

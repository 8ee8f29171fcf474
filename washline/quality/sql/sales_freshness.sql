-- uses: sales
WITH businesses AS (
    SELECT cnpj, (SELECT max(day) FROM sales s WHERE s.cnpj = b.cnpj AND day < DATE '2025-03-15') AS last_sale_day
    FROM (SELECT cnpj FROM shop_customers UNION SELECT cnpj FROM sales WHERE day < DATE '2025-03-15') b
)
SELECT *, coalesce(expected_sales >= 10, true) AS stalled
FROM (SELECT cnpj, last_sale_day, (DATE '2025-03-14' - last_sale_day)::INT AS silent_days,
             (SELECT count(*) FROM sales s WHERE s.cnpj = b.cnpj AND day BETWEEN last_sale_day - 27 AND last_sale_day)
                 * silent_days / 28 AS expected_sales
      FROM businesses b)

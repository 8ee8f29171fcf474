-- uses: sales
WITH daily AS (
    SELECT cnpj, day AS sale_day, count(*) FILTER (status = 'SUCESSO') AS n_sales, count(*) - n_sales AS n_unsuccessful,
           count(DISTINCT cpf) FILTER (status = 'SUCESSO') AS n_buyers,
           count(*) FILTER (status = 'SUCESSO' AND payment_type = 'VOUCHER') AS n_voucher,
           coalesce(sum(amount) FILTER (status = 'SUCESSO'), 0)::DECIMAL(28, 2) AS revenue
    FROM sales WHERE sold_at IS NOT NULL GROUP BY cnpj, day
)
SELECT *, (SELECT sum(revenue) FROM daily o
           WHERE o.cnpj = d.cnpj AND o.sale_day BETWEEN d.sale_day - 29 AND d.sale_day)::DECIMAL(28, 2) AS revenue_30d
FROM daily d

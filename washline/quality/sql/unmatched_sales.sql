-- uses: purchases, customers
SELECT *, (SELECT min(id) FROM customers c
           WHERE c.cnpj = b.cnpj
             AND regexp_replace(c.cpf, '[^0-9]', '', 'g') = nullif(regexp_replace(b.cpf, '[^0-9]', '', 'g'), '')
          ) AS likely_id
FROM (SELECT cnpj, cpf, count(*) AS n_purchases, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spent,
             max(sold_at) AS last_purchase_ts
      FROM purchases ANTI JOIN customers USING (cnpj, cpf)
      GROUP BY ALL) b

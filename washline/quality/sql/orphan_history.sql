-- uses: history, customers
SELECT *, (SELECT min(id) FROM customers c
           WHERE c.cnpj = o.cnpj
             AND c.customer_id = if(regexp_full_match(o.customer_id, ' *0+ *'), '0',
                                    ltrim(trim(o.customer_id, ' '), '0'))) AS likely_id
FROM (SELECT cnpj, customer_id, count(*) AS n_rows, max(sent_at) AS last_sent_at
      FROM history ANTI JOIN customers USING (cnpj, customer_id)
      WHERE customer_id IS NOT NULL
      GROUP BY ALL) o

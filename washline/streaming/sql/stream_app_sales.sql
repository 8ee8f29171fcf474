SELECT sale_id, cnpj, cpf, make_timestamp(epoch_us(sold_at)) AS sold_at, amount, status, payment_type,
       make_timestamp(epoch_us(received_at)) AS received_at
FROM sales_feed
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at, delivery_id) = 1

-- Customer rows with zone-less UTC times, and what can be derived from a single row.
SELECT *,
       length(digits) >= 10 AS reachable,
       CASE WHEN length(digits) = 10 THEN '559' || digits
            WHEN length(digits) = 11 THEN '55' || digits
            WHEN length(digits) > 11 THEN digits END AS dialled,
       (registered_ts - INTERVAL 3 HOUR)::DATE AS registration_day,
       strftime(birth_ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS birth_text,
       strftime(registered_ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS registration_text
FROM (SELECT cnpj, id, id::VARCHAR AS customer_id, name, cpf, phone,
             make_timestamp(epoch_us(birth_ts)) AS birth_ts,
             make_timestamp(epoch_us(registered_ts)) AS registered_ts,
             regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits
      FROM shop_customers)

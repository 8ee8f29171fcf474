-- uses: customers
SELECT DISTINCT cnpj, phone AS raw_phone, dialled, e164, coalesce(e164 = '+' || dialled, false) AS agrees
FROM (SELECT *, ltrim(digits, '0') AS significant,
             if(length(significant) IN (12, 13) AND significant LIKE '55%', significant[3:], significant) AS domestic,
             CASE length(domestic) WHEN 11 THEN '+55' || domestic
                                   WHEN 10 THEN '+55' || domestic[:2] || '9' || domestic[3:] END AS e164
      FROM customers WHERE reachable)

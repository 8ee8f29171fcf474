-- uses: candidates
SELECT cnpj, campaign_type, customer_id,
       CASE WHEN NOT bool_or(reachable) THEN 'no_phone' WHEN bool_or(blocked) THEN 'messaged'
            ELSE 'voucher' END AS reason
FROM candidates
WHERE customer_id IS NOT NULL
GROUP BY cnpj, campaign_type, customer_id
HAVING NOT bool_or(reachable AND NOT blocked AND NOT recent_voucher)

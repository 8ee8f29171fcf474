-- The customer rows that the campaigns select today.
-- uses: candidates
SELECT * EXCLUDE (reachable, recent_voucher, blocked)
FROM candidates
WHERE reachable AND NOT recent_voucher AND NOT blocked

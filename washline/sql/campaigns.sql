-- The four campaigns in order of priority, with their days of cooldown. A welcome blocks for ever.
SELECT *
FROM (VALUES ('birthday', 1, 0), ('welcome', 2, NULL), ('reactivation', 3, 30), ('loyalty', 4, 30))
     AS listed(campaign_type, priority, cooldown)

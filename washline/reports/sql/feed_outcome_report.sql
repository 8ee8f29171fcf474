-- uses: deliveries
SELECT timezone('America/Sao_Paulo', timezone('UTC', received_at))::DATE AS received_day,
       count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (outcome = 'ignored') AS n_ignored,
       count(DISTINCT event_id) FILTER (outcome = 'unchanged') AS n_unchanged,
       count(DISTINCT event_id) FILTER (outcome = 'recorded') AS n_recorded,
       count(DISTINCT event_id) FILTER (outcome = 'rejected') AS n_rejected,
       count(DISTINCT event_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM deliveries
GROUP BY ALL

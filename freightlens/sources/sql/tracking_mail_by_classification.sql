-- Notifications per classification and sender side within a send-date window.
SELECT classification,
       CASE WHEN lower(substr(sender, instr(sender, '@') + 1)) = {home} THEN 'home' ELSE 'external' END AS side,
       count(*) AS rows,
       count(DISTINCT message_id) AS messages,
       min(time_sent_utc) AS first_sent,
       max(time_sent_utc) AS last_sent
FROM message_events
WHERE time_sent_utc >= CAST({start} AS TIMESTAMP_NTZ)
  AND time_sent_utc < CAST({end} AS TIMESTAMP_NTZ) + INTERVAL 1 DAY
GROUP BY 1, 2
ORDER BY rows DESC, classification, side

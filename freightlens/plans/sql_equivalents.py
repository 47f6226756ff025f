"""Plain-SQL statements of what several jobs return, for cross-checking.

Each constant is a standalone query in DuckDB's SQL dialect over the input
tables registered as views under their table names, with the default
configuration (home domain ``haulmark.example``, window 2025-02-03 to
2025-06-13, as-of day 2025-06-16). The test suite runs them with DuckDB and
compares the rows with the Spark jobs of the same name. They state results
only; the Spark jobs are planned independently.
"""

from __future__ import annotations

HOME = "haulmark.example"

# Extracted tracking mail (home senders only).
EXTRACTED_MESSAGES_ALL_SENDERS_SQL = """
WITH base AS (
  SELECT * FROM message_events
  WHERE CAST(time_sent_utc AS DATE) BETWEEN DATE '2025-02-03' AND DATE '2025-06-13'
    AND lower(sender) NOT LIKE '%noreply%'
    AND lower(classification) LIKE '%tracking%'
    AND len(recipients) > 0
),
threads AS (
  SELECT conversation_id FROM base GROUP BY conversation_id HAVING count(DISTINCT message_id) > 1
),
kept AS (
  SELECT b.* FROM base b JOIN threads t ON b.conversation_id IS NOT DISTINCT FROM t.conversation_id
),
flat AS (
  SELECT conversation_id, message_id, subject, email_text, sender, time_sent_utc, time_received_utc,
         mailboxes, classification, categories, unnest(recipients) AS r
  FROM kept
),
grouped AS (
  SELECT conversation_id, message_id, subject, email_text, sender, time_sent_utc, time_received_utc,
         mailboxes, classification, categories,
         list_sort(list_distinct(list(r))) AS recipient,
         list_sort(list_distinct(list(substring(r, strpos(r, '@') + 1)))) AS recipient_domain,
         list_sort(list_distinct(list(CASE WHEN lower(substring(r, strpos(r, '@') + 1)) = 'haulmark.example'
                                          THEN 1 ELSE 0 END))) AS recipient_is_home
  FROM flat
  GROUP BY ALL
),
workdays AS (
  SELECT month_start, count(*) AS workdays FROM work_calendar
  WHERE date >= DATE '2024-01-01' AND date < DATE '2025-06-16' AND workday_flag = 'TRUE'
  GROUP BY month_start
)
SELECT g.conversation_id, g.message_id, g.subject, g.email_text, g.sender,
       substring(g.sender, strpos(g.sender, '@') + 1) AS sender_domain,
       CASE WHEN lower(substring(g.sender, strpos(g.sender, '@') + 1)) = 'haulmark.example' THEN 1 ELSE 0 END AS sender_is_home,
       g.recipient, g.recipient_domain, g.recipient_is_home,
       g.time_sent_utc, CAST(g.time_sent_utc AS DATE) AS sent_date, hour(g.time_sent_utc) AS sent_hour,
       g.time_received_utc, g.mailboxes, g.classification, g.categories,
       c.month_start, w.workdays
FROM grouped g
LEFT JOIN work_calendar c ON c.date = CAST(g.time_sent_utc AS DATE)
LEFT JOIN workdays w ON w.month_start = c.month_start
"""

EXTRACTED_MESSAGES_SQL = f"SELECT * FROM ({EXTRACTED_MESSAGES_ALL_SENDERS_SQL}) WHERE sender_is_home = 1"

# Flat load crosswalk.
LOAD_CROSSWALK_SQL = """
WITH chain AS (
  SELECT a.load_number, a.order_number, op.order_party_id, p.party_code, p.name AS party_name
  FROM load_activity a
  JOIN customer_orders o ON o.order_number = a.order_number AND o.is_deleted = 0
  JOIN order_parties op ON op.order_id = o.order_id AND op.is_deleted = 0
  JOIN parties p ON p.party_number = op.party_number AND p.is_deleted = 0 AND p.party_code LIKE 'C%'
  WHERE a.is_deleted = 0 AND a.created_at >= TIMESTAMP '2025-02-03 00:00:00'
),
ids AS (
  SELECT DISTINCT * FROM (
    SELECT c.load_number, c.party_code, c.party_name, r.value AS refnum
    FROM chain c JOIN reference_numbers r
      ON r.foreign_id = c.order_party_id AND r.entity_id = 2 AND r.is_deleted = 0
    UNION ALL
    SELECT load_number, party_code, party_name, CAST(order_number AS VARCHAR) FROM chain
    UNION ALL
    SELECT load_number, party_code, party_name, CAST(load_number AS VARCHAR) FROM chain
  )
),
carriers AS (
  SELECT p.party_code AS carrier_code, p.name AS carrier_name
  FROM parties p JOIN party_types t ON t.party_type_id = p.party_type_id AND t.description = 'Carriers'
),
booked AS (
  SELECT i.*, b.carrier_code, c.carrier_name
  FROM ids i
  JOIN load_bookings b ON b.load_number = i.load_number AND b.bounced = false AND b.is_truckload = true
  JOIN carriers c ON c.carrier_code = b.carrier_code
)
SELECT load_number, party_code, party_name, refnum, carrier_code, carrier_name
FROM booked
WHERE load_number IS NOT NULL
  AND load_number IN (SELECT load_number FROM booked GROUP BY load_number HAVING count(DISTINCT carrier_code) = 1)
"""

# Identifier lookup: one winning group per upper-cased refnum.
REFNUM_LOOKUP_SQL = f"""
WITH flat AS ({LOAD_CROSSWALK_SQL}),
keys AS (
  SELECT DISTINCT upper(refnum) AS refnum, load_number, party_code, carrier_code, carrier_name
  FROM flat WHERE refnum IS NOT NULL AND upper(refnum) <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY refnum ORDER BY
    load_number DESC NULLS FIRST, party_code DESC NULLS FIRST,
    carrier_code DESC NULLS FIRST, carrier_name DESC NULLS FIRST) AS rn
  FROM keys
)
SELECT refnum, CAST(load_number AS VARCHAR) AS load_number, party_code, carrier_code, carrier_name
FROM ranked WHERE rn = 1
"""

# Crosswalk stage sizes.
CROSSWALK_STATS_SQL = f"""
WITH flat AS ({LOAD_CROSSWALK_SQL})
SELECT (SELECT count(*) FROM flat) AS flat_rows,
       (SELECT count(*) FROM (SELECT DISTINCT load_number, party_code, carrier_code, carrier_name FROM flat)) AS grouped_rows,
       (SELECT count(*) FROM ({REFNUM_LOOKUP_SQL})) AS lookup_keys
"""

# Staff directory.
WORKER_DIRECTORY_SQL = """
SELECT w.worker_id, w.login, w.email_address,
       CASE WHEN w.email_address IS NULL THEN NULL
            WHEN strpos(w.email_address, '@') = 0 THEN w.login || w.email_address
            ELSE w.login || substring(w.email_address, strpos(w.email_address, '@')) END AS mailbox,
       w.job_category, w.branch_code, b.rollup_name, w.remote_flag, w.location_name
FROM workers w JOIN branches b ON b.branch_code = w.branch_code
WHERE w.job_category IS NOT NULL
"""

# Mailboxes seen in mail, classified against the staff directory.
CLASSIFIED_MAILBOXES_SQL = f"""
WITH boxes AS (
  SELECT DISTINCT m.name AS mailbox_name
  FROM (SELECT unnest(mailboxes) AS m FROM message_events) WHERE m.id IS NOT NULL
),
directory AS ({WORKER_DIRECTORY_SQL})
SELECT mailbox_name,
       CASE WHEN EXISTS (SELECT 1 FROM directory d WHERE d.mailbox = boxes.mailbox_name) THEN 'Individual' ELSE 'Shared' END AS mailbox_type
FROM boxes
"""

# One row per delivered mailbox entry.
FLAT_MAILBOXES_SQL = """
SELECT message_id, time_received_utc, sender, m.id AS mailbox_id, m.name AS mailbox_name, m.type AS mailbox_type
FROM (SELECT message_id, time_received_utc, sender, unnest(mailboxes) AS m FROM message_events)
WHERE m.id IS NOT NULL
"""

# Repeated deliveries of one message id.
DUPLICATE_DELIVERIES_SQL = """
WITH copies AS (
  SELECT message_id, count(*) AS rows,
         count(DISTINCT (conversation_id, message_id, subject, email_text, sender, recipients, time_sent_utc,
                         time_received_utc, mailboxes, classification, categories)) AS distinct_rows,
         count(DISTINCT coalesce(email_text, chr(0) || 'null')) AS bodies,
         CAST(floor(epoch(max(time_received_utc)) - epoch(min(time_received_utc))) AS BIGINT) AS max_receive_gap_seconds
  FROM message_events GROUP BY message_id HAVING count(*) >= 2
),
names AS (
  SELECT message_id, count(DISTINCT m.name) AS mailbox_names
  FROM (SELECT message_id, unnest(mailboxes) AS m FROM message_events) GROUP BY message_id
)
SELECT c.message_id, c.rows, c.distinct_rows, coalesce(n.mailbox_names, 0) AS mailbox_names, c.bodies, c.max_receive_gap_seconds
FROM copies c LEFT JOIN names n USING (message_id)
"""

# Sending domains by volume.
SENDER_VOLUME_SQL = """
WITH d AS (
  SELECT message_id,
         CASE WHEN strpos(sender, '@') > 0 THEN lower(trim(substring(sender, strpos(sender, '@') + 1)))
              ELSE lower(trim(sender)) END AS sender_domain
  FROM message_events
)
SELECT sender_domain, count(*) AS rows, count(DISTINCT message_id) AS messages,
       100.0 * count(*) / (SELECT count(*) FROM message_events) AS share_pct
FROM d GROUP BY sender_domain
"""

# Per-thread summary.
THREAD_SUMMARY_SQL = """
SELECT conversation_id, count(DISTINCT message_id) AS messages, count(*) AS rows,
       min(time_sent_utc) AS first_sent, max(time_sent_utc) AS last_sent,
       count(DISTINCT CASE WHEN lower(substring(sender, strpos(sender, '@') + 1)) = 'haulmark.example' THEN message_id END) AS home_messages,
       count(DISTINCT CASE WHEN lower(substring(sender, strpos(sender, '@') + 1)) <> 'haulmark.example' THEN message_id END) AS external_messages,
       count(DISTINCT lower(trim(sender))) AS senders
FROM message_events WHERE conversation_id IS NOT NULL
GROUP BY conversation_id
"""

# Send-hour profile by side.
SEND_HOUR_PROFILE_SQL = """
SELECT CASE WHEN lower(substring(sender, strpos(sender, '@') + 1)) = 'haulmark.example' THEN 'home' ELSE 'external' END AS side,
       hour(time_sent_utc) AS sent_hour, count(DISTINCT message_id) AS messages
FROM message_events WHERE time_sent_utc IS NOT NULL
GROUP BY ALL
"""

# Validation status of every row.
MESSAGE_VALIDATION_SQL = """
SELECT message_id, time_received_utc,
       CASE WHEN conversation_id IS NULL OR conversation_id = '' THEN 'no_thread'
            WHEN time_sent_utc IS NULL THEN 'no_send_time'
            WHEN recipients IS NULL OR len(recipients) = 0 THEN 'no_recipients'
            WHEN strpos(sender, '@') = 0 THEN 'bad_sender'
            ELSE 'ok' END AS status
FROM message_events
"""

# Extract-level reports.
MESSAGE_FANOUT_SQL = f"SELECT message_id, count(*) AS rows FROM ({EXTRACTED_MESSAGES_SQL}) GROUP BY message_id"

PROFILE_EXTRACT_SQL = f"""
SELECT count(*) AS rows, 19 AS columns, min(sent_date) AS first_sent_date, max(sent_date) AS last_sent_date
FROM ({EXTRACTED_MESSAGES_SQL})
"""

UNIQUE_RECIPIENT_DOMAINS_SQL = f"""
SELECT DISTINCT d AS domain FROM (
  SELECT lower(trim(unnest(recipient_domain))) AS d FROM ({EXTRACTED_MESSAGES_SQL})
) WHERE d <> '' AND d <> 'haulmark.example'
"""

DOMAIN_OVERLAP_SQL = f"""
WITH per AS (
  SELECT DISTINCT rid, sender_is_home, d AS domain FROM (
    SELECT row_number() OVER () AS rid, sender_is_home, lower(trim(unnest(recipient_domain))) AS d
    FROM ({EXTRACTED_MESSAGES_ALL_SENDERS_SQL})
  ) WHERE d <> '' AND d <> 'haulmark.example'
)
SELECT domain, count(*) FILTER (WHERE sender_is_home = 1) AS home_rows,
       count(*) FILTER (WHERE sender_is_home = 0) AS external_rows,
       CASE WHEN count(*) FILTER (WHERE sender_is_home = 1) > 0 AND count(*) FILTER (WHERE sender_is_home = 0) > 0 THEN 'both'
            WHEN count(*) FILTER (WHERE sender_is_home = 1) > 0 THEN 'home' ELSE 'external' END AS side
FROM per GROUP BY domain
"""

NUMBER_THREAD_MESSAGES_SQL = f"""
SELECT message_id, time_received_utc, conversation_id,
       CAST(row_number() OVER (PARTITION BY conversation_id ORDER BY time_sent_utc, message_id, time_received_utc) AS INTEGER) AS position
FROM ({EXTRACTED_MESSAGES_SQL})
"""

LARGEST_THREADS_SQL = f"""
SELECT conversation_id, messages, CAST(row_number() OVER (ORDER BY messages DESC, conversation_id) AS INTEGER) AS rank
FROM (SELECT conversation_id, count(DISTINCT message_id) AS messages FROM ({EXTRACTED_MESSAGES_SQL})
      WHERE conversation_id IS NOT NULL GROUP BY conversation_id)
ORDER BY messages DESC, conversation_id LIMIT 25
"""

STRIP_TAGS_FALLBACK_SQL = """
SELECT message_id, time_received_utc,
       trim(regexp_replace(regexp_replace(coalesce(email_text, ''), '<[^>]+>', ' ', 'g'), '[\\s\\p{Z}]+', ' ', 'g')) AS text_fallback
FROM message_events
"""

# Extracted messages with staff identity of the sender and the staff among recipients.
MESSAGES_WITH_WORKERS_SQL = f"""
WITH ext AS ({EXTRACTED_MESSAGES_SQL}),
dir AS ({WORKER_DIRECTORY_SQL}),
boxes AS ({CLASSIFIED_MAILBOXES_SQL})
SELECT e.message_id, e.time_received_utc, e.sender,
       d.login AS sender_login, d.mailbox AS sender_mailbox,
       coalesce(b.mailbox_type, 'Shared') AS sender_mailbox_type,
       coalesce((SELECT list_sort(list_distinct(list(d2.login))) FROM dir d2
                 WHERE d2.email_address IS NOT NULL AND list_contains(e.recipient, d2.email_address)),
                CAST([] AS VARCHAR[])) AS recipient_logins
FROM ext e
LEFT JOIN dir d ON d.email_address = e.sender
LEFT JOIN boxes b ON b.mailbox_name = d.mailbox
"""

# Reference strings held by groups of two or more loads.
REFNUM_COLLISIONS_SQL = f"""
WITH flat AS ({LOAD_CROSSWALK_SQL}),
keys AS (
  SELECT DISTINCT upper(refnum) AS refnum, load_number, party_code, carrier_code, carrier_name
  FROM flat WHERE refnum IS NOT NULL AND upper(refnum) <> ''
)
SELECT refnum, count(DISTINCT load_number) AS loads, count(DISTINCT party_code) AS customers
FROM keys GROUP BY refnum HAVING count(DISTINCT load_number) >= 2
"""

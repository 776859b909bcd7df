-- Attempts on company northbeam's violations, numbered per violation oldest first, time as ISO text.
SELECT violation_id,
       CAST(row_number() OVER (PARTITION BY violation_id ORDER BY executed_at, id) AS INTEGER) AS attempt_no,
       id AS approval_id, action_idx, target_system, action_type, status, external_id, message, error,
       strftime(ts, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(ts) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS executed_at_text
FROM (SELECT *, executed_at AT TIME ZONE 'UTC' AS ts FROM action_audit) WHERE company_id = 'northbeam'

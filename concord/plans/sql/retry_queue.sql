-- Actions with no succeeded attempt, with their newest attempt's details.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY company_id, violation_id, action_idx ORDER BY executed_at DESC, id DESC) AS rk,
                  count(*) OVER (PARTITION BY company_id, violation_id, action_idx) AS n,
                  count(*) FILTER (WHERE status = 'succeeded') OVER (PARTITION BY company_id, violation_id, action_idx) AS ok
           FROM action_audit)
SELECT company_id, violation_id, action_idx, target_system, action_type, parameters_json,
       CAST(n AS BIGINT) AS failed_attempts, executed_at AS last_failed_at
FROM r WHERE rk = 1 AND ok = 0

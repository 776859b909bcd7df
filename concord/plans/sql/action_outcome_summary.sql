-- Attempts, successes, failures, actions and finished actions per company, system and action type.
WITH newest AS (
  SELECT company_id, violation_id, action_idx, status FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, violation_id, action_idx ORDER BY executed_at DESC, id DESC) AS rk
    FROM action_audit) WHERE rk = 1),
per_action AS (
  SELECT company_id, target_system, action_type, violation_id, action_idx, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'succeeded') AS ok, count(*) FILTER (WHERE status = 'failed') AS bad
  FROM action_audit GROUP BY ALL)
SELECT p.company_id, p.target_system, p.action_type, CAST(sum(p.attempts) AS BIGINT) AS attempts,
       CAST(sum(p.ok) AS BIGINT) AS succeeded, CAST(sum(p.bad) AS BIGINT) AS failed, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE n.status = 'succeeded') AS BIGINT) AS actions_done
FROM per_action p JOIN newest n USING (company_id, violation_id, action_idx)
GROUP BY p.company_id, p.target_system, p.action_type

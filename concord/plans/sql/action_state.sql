-- Newest attempt's status, attempt count and the error to show, per logged action.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY company_id, violation_id, action_idx ORDER BY executed_at DESC, id DESC) AS rk,
                  count(*) OVER (PARTITION BY company_id, violation_id, action_idx) AS n FROM action_audit)
SELECT company_id, violation_id, action_idx, status AS state, CAST(n AS BIGINT) AS attempts,
       CASE WHEN status = 'succeeded' THEN NULL WHEN error IS NULL OR error = '' THEN 'Unknown error' ELSE error END AS last_error
FROM r WHERE rk = 1

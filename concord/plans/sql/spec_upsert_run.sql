-- Final spec per company: first submission inserts at version 1, each later replace bumps it.
WITH o AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY submitted_at, submission_id) AS pos
           FROM spec_submissions),
eff AS (SELECT * FROM o WHERE pos = 1 OR write_mode = 'replace'),
last AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY pos DESC) AS rk,
                count(*) OVER (PARTITION BY company_id) AS n FROM eff)
SELECT company_id, spec_json, CAST(n AS INTEGER) AS version, submitted_at AS approved_at, agent_run_id
FROM last WHERE rk = 1

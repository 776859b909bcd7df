-- CRM account status mapped through the status vocabulary; unknown labels pass through.
WITH v AS (SELECT DISTINCT alias, canonical FROM status_vocabulary WHERE kind = 'status')
SELECT a.id, a.status, coalesce(v.canonical, a.status) AS canonical_status
FROM crm_account a LEFT JOIN v ON v.alias = a.status

-- Label spellings grouped by their normalized form under the commonest spelling.
WITH v AS (
  SELECT 'crm_account' AS table_name, 'status' AS column_name, status AS value FROM crm_account
  UNION ALL SELECT 'crm_account', 'type', type FROM crm_account
  UNION ALL SELECT 'billing_subscription_history', 'status', status FROM billing_subscription_history
  UNION ALL SELECT 'marketing_contact', 'property_tk_current_sequence', property_tk_current_sequence FROM marketing_contact
  UNION ALL SELECT 'marketing_contact', 'property_hs_lead_status', property_hs_lead_status FROM marketing_contact),
c AS (SELECT table_name, column_name, value, count(*) AS n,
             regexp_replace(regexp_replace(lower(value), '^\s+|\s+$', '', 'g'), '[\s_-]+', ' ', 'g') AS normalized
      FROM v WHERE value IS NOT NULL GROUP BY table_name, column_name, value)
SELECT table_name, column_name, normalized, arg_min(value, (-n, value)) AS canonical,
       list_sort(list(value)) AS variants, CAST(sum(n) AS BIGINT) AS total_count
FROM c GROUP BY ALL

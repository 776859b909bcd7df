-- Exact cardinality of every column of crm_account and marketing_contact, and the top 20 values
-- (NULL counted, NULL first on ties) unless a column has more than 50 distinct values.
WITH a AS (SELECT *, synced_at AT TIME ZONE 'UTC' AS ts FROM crm_account),
m AS (SELECT *, synced_at AT TIME ZONE 'UTC' AS ts FROM marketing_contact),
v AS (
  SELECT 'crm_account' AS table_name, 'id' AS column_name, id AS value FROM a
  UNION ALL SELECT 'crm_account', 'name', name FROM a
  UNION ALL SELECT 'crm_account', 'type', type FROM a
  UNION ALL SELECT 'crm_account', 'description', description FROM a
  UNION ALL SELECT 'crm_account', 'status', status FROM a
  UNION ALL SELECT 'crm_account', 'synced_at', strftime(ts, '%Y-%m-%d %H:%M:%S')
      || CASE WHEN microsecond(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END FROM a
  UNION ALL SELECT 'marketing_contact', 'id', CAST(id AS VARCHAR) FROM m
  UNION ALL SELECT 'marketing_contact', 'property_email', property_email FROM m
  UNION ALL SELECT 'marketing_contact', 'property_firstname', property_firstname FROM m
  UNION ALL SELECT 'marketing_contact', 'property_lastname', property_lastname FROM m
  UNION ALL SELECT 'marketing_contact', 'property_tk_seed_id', property_tk_seed_id FROM m
  UNION ALL SELECT 'marketing_contact', 'property_tk_current_sequence', property_tk_current_sequence FROM m
  UNION ALL SELECT 'marketing_contact', 'property_hs_lead_status', property_hs_lead_status FROM m
  UNION ALL SELECT 'marketing_contact', 'synced_at', strftime(ts, '%Y-%m-%d %H:%M:%S')
      || CASE WHEN microsecond(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END FROM m),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v GROUP BY ALL),
card AS (SELECT table_name, column_name, count(value) AS cardinality FROM c GROUP BY ALL),
r AS (SELECT c.*, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rk
      FROM c)
SELECT r.table_name, r.column_name, CAST(k.cardinality AS BIGINT) AS cardinality, false AS is_high,
       CAST(r.rk AS INTEGER) AS value_rank, r.value, CAST(r.n AS BIGINT) AS value_count
FROM r JOIN card k USING (table_name, column_name) WHERE k.cardinality <= 50 AND r.rk <= 20
UNION ALL
SELECT table_name, column_name, NULL, true, NULL, NULL, NULL FROM card WHERE cardinality > 50

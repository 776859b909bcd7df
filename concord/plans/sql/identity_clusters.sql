-- People linked across systems by shared lower-cased emails (NULL and empty never link) and identity
-- fractures; each record's cluster is the smallest record label it reaches, and its size.
WITH RECURSIVE recs AS (
  SELECT 'salesforce:' || id AS node, email FROM crm_contact
  UNION ALL SELECT 'stripe:' || id, email FROM billing_customer
  UNION ALL SELECT DISTINCT 'hubspot:' || CAST(id AS VARCHAR), property_email FROM marketing_contact),
m AS (SELECT DISTINCT id, property_email, property_firstname, property_lastname FROM marketing_contact),
edges0 AS (
  SELECT node AS a, '~email:' || lower(email) AS b FROM recs WHERE email IS NOT NULL AND email <> ''
  UNION ALL
  SELECT 'salesforce:' || c.id, 'hubspot:' || CAST(m.id AS VARCHAR)
  FROM crm_contact c
  JOIN m ON lower(c.first_name) = lower(m.property_firstname)
        AND lower(c.last_name) = lower(m.property_lastname)
        AND lower(c.email) <> lower(m.property_email)
        AND (string_split(c.email, '@'))[2] = (string_split(m.property_email, '@'))[2]),
edges AS (SELECT a AS src, b AS dst FROM edges0 UNION SELECT b, a FROM edges0),
reach(node, label) AS (
  SELECT node, node FROM (SELECT DISTINCT node FROM recs)
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node),
labels AS (
  SELECT node, min(label) AS cluster_id FROM reach
  WHERE node IN (SELECT node FROM recs) GROUP BY node)
SELECT node, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM labels

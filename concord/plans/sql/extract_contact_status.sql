-- Lifecycle label of exactly formed contact descriptions and its canonical label.
WITH v AS (SELECT DISTINCT alias, canonical FROM status_vocabulary WHERE kind = 'status'),
l AS (SELECT id, CASE WHEN regexp_full_match(description, '\[seed:[^\]]*\] status=.+', 's')
                      THEN regexp_extract(description, '^\[seed:[^\]]*\] status=(.+)$', 1, 's') END AS status_label
      FROM crm_contact)
SELECT l.id, l.status_label, coalesce(v.canonical, l.status_label) AS canonical_status
FROM l LEFT JOIN v ON v.alias = l.status_label

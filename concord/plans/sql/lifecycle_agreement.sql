-- People, by what each system says about them.
WITH label AS (
  SELECT lower(email) AS person,
         nullif(regexp_extract(description, '^\[seed:[^\]]*\] status=(.+)$', 1, 's'), '') AS label
  FROM crm_contact WHERE email <> ''),
vocabulary AS (SELECT DISTINCT alias, canonical FROM status_vocabulary WHERE kind = 'status'),
crm AS (
  SELECT person, coalesce(list_sort(list(DISTINCT coalesce(canonical, label))
                                    FILTER (coalesce(canonical, label) IS NOT NULL)), []) AS crm_labels
  FROM label LEFT JOIN vocabulary ON alias = label GROUP BY person),
customer AS (SELECT DISTINCT lower(email) AS person, id FROM billing_customer WHERE email <> ''),
billing AS (
  SELECT person, coalesce(list_sort(list(DISTINCT status) FILTER (status IS NOT NULL)), []) AS billing_statuses
  FROM customer c LEFT JOIN billing_subscription_history h ON h.customer_id = c.id AND h.is_current GROUP BY person),
invoice AS (SELECT customer_id, id, max(total) AS total FROM billing_invoice WHERE status = 'paid' GROUP BY ALL),
paid AS (SELECT person, sum(total) AS paid FROM customer c JOIN invoice i ON i.customer_id = c.id GROUP BY person),
marketing AS (
  SELECT lower(property_email) AS person,
         coalesce(list_sort(list(DISTINCT property_tk_current_sequence)
                            FILTER (property_tk_current_sequence IS NOT NULL)), []) AS sequences
  FROM marketing_contact WHERE property_email <> '' GROUP BY ALL)
SELECT crm_labels, billing_statuses, sequences, count(*) AS people, CAST(coalesce(sum(paid), 0) AS BIGINT) AS paid_total_cents
FROM crm FULL JOIN billing USING (person) FULL JOIN marketing USING (person) LEFT JOIN paid USING (person)
GROUP BY ALL

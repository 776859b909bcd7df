-- Marketing sequences that contradict the current subscription statuses of the email-matched customer.
WITH m AS (
  SELECT DISTINCT id, property_email, property_tk_current_sequence FROM marketing_contact
  WHERE property_tk_current_sequence IN ('Paying Customer Onboarding', 'Engaged Trial')
), st AS (
  SELECT customer_id, list_sort(list(DISTINCT status)) AS s FROM billing_subscription_history
  WHERE is_current GROUP BY customer_id
), pairs AS (
  SELECT m.property_email, m.property_tk_current_sequence, m.id AS hubspot_contact_id, cu.id AS stripe_customer_id,
         coalesce(st.s, []) AS current_statuses
  FROM m JOIN billing_customer cu ON lower(cu.email) = lower(m.property_email)
  LEFT JOIN st ON st.customer_id = cu.id
), flagged AS (
  SELECT *, CASE
    WHEN property_tk_current_sequence = 'Paying Customer Onboarding'
         AND NOT (list_contains(current_statuses, 'active') OR list_contains(current_statuses, 'past_due'))
      THEN 'onboarding_without_paying_subscription'
    WHEN property_tk_current_sequence = 'Engaged Trial' AND list_contains(current_statuses, 'active')
      THEN 'trial_sequence_but_paying' END AS mismatch
  FROM pairs)
SELECT * FROM flagged WHERE mismatch IS NOT NULL

-- Customers billed under the other email of a CRM contact, and the subscriptions that break D1 or D2 because of it.
WITH links AS (
  SELECT DISTINCT c.id AS contact, c.email AS contact_email, lower(m.property_email) AS alias
  FROM crm_contact c JOIN marketing_contact m
    ON lower(c.first_name) = lower(m.property_firstname) AND lower(c.last_name) = lower(m.property_lastname)
   AND lower(c.email) <> lower(m.property_email)
   AND (string_split(c.email, '@'))[2] = (string_split(m.property_email, '@'))[2]),
pairs AS (
  SELECT DISTINCT contact, contact_email, u.id AS customer, u.email AS billing_email
  FROM links JOIN billing_customer u ON lower(u.email) = alias),
invoices AS (SELECT DISTINCT id, customer_id, subscription_id, status, total, created FROM billing_invoice),
newest AS (
  SELECT subscription_id, arg_max(total, (created IS NOT NULL, coalesce(created, TIMESTAMPTZ '1970-01-01'), id)) AS total
  FROM invoices GROUP BY subscription_id),
newest_paid AS (
  SELECT subscription_id, arg_max(total, (created IS NOT NULL, coalesce(created, TIMESTAMPTZ '1970-01-01'), id)) AS total
  FROM invoices WHERE status = 'paid' GROUP BY subscription_id),
broken AS (
  SELECT DISTINCT p.contact, p.customer, 'D1' AS rule_id, s.id AS sub, n.total FROM pairs p
  JOIN crm_contact c ON c.id = p.contact JOIN crm_account a ON a.id = c.account_id
  JOIN billing_subscription_history s ON s.customer_id = p.customer AND s.is_current
  LEFT JOIN newest n ON n.subscription_id = s.id
  WHERE contains(a.description, '[seed:') AND contains(c.description, 'status=Churned')
    AND s.status IN ('active', 'trialing', 'past_due')
  UNION ALL
  SELECT DISTINCT p.contact, p.customer, 'D2', s.id, n.total FROM pairs p
  JOIN crm_contact c ON c.id = p.contact
  JOIN billing_subscription_history s ON s.customer_id = p.customer AND s.is_current AND s.status = 'active'
  JOIN newest_paid n ON n.subscription_id = s.id
  WHERE contains(c.description, 'status=Trial')),
paid AS (SELECT customer_id, sum(total) AS total FROM invoices WHERE status = 'paid' GROUP BY customer_id)
SELECT p.contact AS salesforce_contact_id, p.contact_email, p.customer AS stripe_customer_id, p.billing_email,
       CAST(coalesce(i.total, 0) AS BIGINT) AS paid_total_cents, b.rule_id, b.sub AS stripe_subscription_id,
       b.total AS impact_cents
FROM pairs p LEFT JOIN broken b USING (contact, customer) LEFT JOIN paid i ON i.customer_id = p.customer

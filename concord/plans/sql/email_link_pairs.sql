-- CRM contact and billing customer pairs whose lower-cased emails are equal.
SELECT c.id AS contact_id, b.id AS customer_id, lower(c.email) AS email_key
FROM crm_contact c JOIN billing_customer b ON lower(c.email) = lower(b.email)

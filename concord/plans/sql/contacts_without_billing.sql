-- CRM contacts that no billing customer matches by lower-cased email.
SELECT c.id, c.email FROM crm_contact c
WHERE NOT EXISTS (SELECT 1 FROM billing_customer b WHERE lower(b.email) = lower(c.email))

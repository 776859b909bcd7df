-- Marketing contacts in an onboarding or trial sequence whose billing customer got a succeeded refund.
WITH m AS (
  SELECT DISTINCT id, property_email, property_tk_current_sequence FROM marketing_contact
  WHERE property_tk_current_sequence IN ('Paying Customer Onboarding', 'Engaged Trial')
)
SELECT m.property_email, m.property_tk_current_sequence, m.id AS hubspot_contact_id,
       cu.id AS stripe_customer_id, ch.id AS stripe_charge_id, r.id AS stripe_refund_id,
       r.created AS refund_created_at
FROM m
JOIN billing_customer cu ON lower(cu.email) = lower(m.property_email)
JOIN billing_charge ch ON ch.customer_id = cu.id
JOIN billing_refund r ON r.charge_id = ch.id AND r.status = 'succeeded'

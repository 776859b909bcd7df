-- CRM and marketing contacts with equal names (without case), different emails and one domain.
WITH m AS (
  SELECT DISTINCT id, property_email, property_firstname, property_lastname FROM marketing_contact
)
SELECT c.first_name, c.last_name, c.email AS sf_email, c.id AS salesforce_contact_id,
       m.property_email AS hubspot_email, m.id AS hubspot_contact_id
FROM crm_contact c
JOIN m ON lower(c.first_name) = lower(m.property_firstname)
      AND lower(c.last_name) = lower(m.property_lastname)
      AND lower(c.email) <> lower(m.property_email)
      AND (string_split(c.email, '@'))[2] = (string_split(m.property_email, '@'))[2]

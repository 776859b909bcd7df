-- The Customer entity across the three systems.
SELECT 'salesforce' AS system, id AS record_id, email, first_name, last_name FROM crm_contact
UNION ALL
SELECT 'stripe', id, email, NULL, NULL FROM billing_customer
UNION ALL
SELECT DISTINCT 'hubspot', CAST(id AS VARCHAR), property_email, property_firstname, property_lastname
FROM marketing_contact

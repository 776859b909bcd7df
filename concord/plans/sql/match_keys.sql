-- Lower-cased email and names and the email domain of CRM contacts and distinct marketing records.
SELECT 'salesforce' AS system, id AS record_id, lower(email) AS email_key, lower(first_name) AS first_key,
       lower(last_name) AS last_key, (string_split(email, '@'))[2] AS domain
FROM crm_contact
UNION ALL
SELECT DISTINCT 'hubspot', CAST(id AS VARCHAR), lower(property_email), lower(property_firstname),
       lower(property_lastname), (string_split(property_email, '@'))[2]
FROM marketing_contact

-- Marketing rows whose seed marker starts with 'D', in marker order.
SELECT property_tk_seed_id AS seed_id, property_firstname, property_lastname, property_email,
       property_tk_current_sequence
FROM marketing_contact WHERE starts_with(property_tk_seed_id, 'D') ORDER BY seed_id

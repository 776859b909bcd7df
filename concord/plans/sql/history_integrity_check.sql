-- Subscriptions without exactly one current row, or with a NULL current flag.
WITH g AS (SELECT id, count(*) AS row_count, count(*) FILTER (WHERE is_current) AS current_rows,
                  count(*) FILTER (WHERE is_current IS NULL) AS null_flag_rows
           FROM billing_subscription_history GROUP BY id)
SELECT id, CAST(row_count AS BIGINT) AS row_count, CAST(current_rows AS BIGINT) AS current_rows,
       CAST(null_flag_rows AS BIGINT) AS null_flag_rows,
       CASE WHEN current_rows > 1 THEN 'several_current' WHEN current_rows = 0 THEN 'no_current'
            ELSE 'null_flag' END AS problem
FROM g WHERE current_rows <> 1 OR null_flag_rows > 0

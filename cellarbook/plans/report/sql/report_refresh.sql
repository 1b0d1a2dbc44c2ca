WITH fresh AS (SELECT * FROM $customer_report SEMI JOIN report_request USING (customer_id))
SELECT *, 'inserted' AS action FROM fresh ANTI JOIN report_customer USING (customer_id)
UNION ALL
SELECT *, 'updated' FROM fresh SEMI JOIN report_customer USING (customer_id)
UNION ALL
SELECT *, 'kept' FROM report_customer ANTI JOIN fresh USING (customer_id)

SELECT * EXCLUDE (action) FROM $report_refresh

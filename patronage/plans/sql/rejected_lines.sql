-- uses: judged_lines
SELECT * EXCLUDE (units, invoice_time) FROM judged_lines WHERE reason IS NOT NULL

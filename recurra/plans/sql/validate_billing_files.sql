-- uses: billing_line_fields
SELECT line_id, file_name, verdict FROM billing_line_fields

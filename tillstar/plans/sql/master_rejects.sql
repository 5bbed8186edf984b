SELECT source_file, line_no, received_at, line, reject_reason
FROM master_records WHERE reject_reason IS NOT NULL

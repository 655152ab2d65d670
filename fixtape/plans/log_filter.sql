-- Raw log lines containing the default needle as a literal substring.
SELECT line_id, file, value FROM fix_lines WHERE contains(value, '55=NEDUEUR')

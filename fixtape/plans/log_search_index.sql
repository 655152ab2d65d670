-- Every line that contains one of three search texts, once per text.
SELECT needle, line_id, file, value
FROM fix_lines, (VALUES ('connection lost'), ('sesión número'), ('262=REQ0')) AS n(needle)
WHERE contains(value, needle)

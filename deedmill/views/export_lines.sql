-- Export lines with their dates repaired, and why cleaning drops them if it does.
SELECT *,
       regexp_replace(line_text, ',(\d\d)/(\d\d)/(\d{4})', ',\3-\1-\2 00:00:00', 'g') AS clean_text,
       CASE WHEN contains(clean_text, '0200-02-29') THEN 'impossible_date'
            WHEN contains(clean_text, '""') THEN 'doubled_quote'
            WHEN NOT regexp_matches(clean_text, '^[0-9A-Z]') THEN 'first_character' END AS dropped
FROM landed_lines
WHERE regexp_matches(file_name, '^(real|personal|code)/')

SELECT file_name, line_no,
       regexp_extract(file_name, '^tax_lots/([^_/]+)_[^/]+\.csv$', 1) AS release,
       if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
          [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
           FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
          NULL) AS fields
FROM landed_lines
WHERE starts_with(file_name, 'tax_lots/')
QUALIFY fetched_on = max(fetched_on) OVER (PARTITION BY file_name)

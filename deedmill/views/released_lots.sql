WITH named AS (
    SELECT d.release, file_name, d.line_no, [lower(h) FOR h IN header.fields] AS names,
           d.fields AS texts,
           [try_cast(regexp_extract(f, '^-?\d+$') AS BIGINT) FOR f IN d.fields] AS wholes,
           [try_cast(regexp_extract(f, '^-?\d+(\.\d+)?$') AS DOUBLE) FOR f IN d.fields] AS numbers
    FROM tax_roll_lines d JOIN tax_roll_lines header USING (file_name)
    WHERE header.line_no = 1 AND d.line_no <> 1 AND len(d.fields) = len(header.fields)
      AND d.release <> ''
)
SELECT release, file_name, line_no,
       wholes[list_position(names, 'borocode')] AS borocode,
       wholes[list_position(names, 'block')] AS block,
       wholes[list_position(names, 'lot')] AS lot,
       texts[list_position(names, 'ownername')] AS ownername,
       texts[list_position(names, 'zonedist3')] AS zonedist3,
       wholes[list_position(names, 'unitsres')] AS unitsres,
       numbers[list_position(names, 'assesstot')] AS assesstot,
       numbers[list_position(names, 'ct2000')] AS ct2000,
       numbers[list_position(names, 'ct2010')] AS ct2010,
       numbers[list_position(names, 'maxallwfar')] AS maxallwfar,
       numbers[list_position(names, 'residfar')] AS residfar
FROM named

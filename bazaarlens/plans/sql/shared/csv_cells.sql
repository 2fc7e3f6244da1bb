-- Every field of every CSV record under its header name. Record 1 is the header itself.
WITH lines AS (
    SELECT * EXCLUDE (csv_text),
           regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM csv_files
), records AS (
    SELECT * EXCLUDE (records),
           generate_subscripts(records, 1) AS record_no,
           regexp_extract_all(unnest(records) || ',', '((?:"[^"]*"|[^",])*),', 1) AS fields
    FROM lines
), fields AS (
    SELECT * EXCLUDE (fields),
           generate_subscripts(fields, 1) AS position,
           nullif(replace(regexp_replace(unnest(fields), '(?s)^"(.*)"$', '\1'), '""', '"'), '')
               AS text
    FROM records
)
SELECT field.*, header.text AS column_name
FROM fields AS field
JOIN fields AS header USING (file_id, position)
WHERE header.record_no = 1

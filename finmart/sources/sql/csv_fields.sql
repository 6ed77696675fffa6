-- Each landed line as a list of trimmed, unquoted fields, beside its file's header.
WITH split AS (
    SELECT *, [
        if(field LIKE '"%"', trim(replace(field[2:-2], '""', '"'), ' '), field)
        FOR field IN [
            trim(piece, ' ')
            FOR piece IN regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)
        ]
    ] AS fields
    FROM txn_csv_lines
), placed AS (
    SELECT *, first(fields) OVER file AS header, row_number() OVER file = 1 AS is_header,
           file_name LIKE '%.csv' AND regexp_matches(lower(file_name), 'fraud|train|test') AS is_named
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
)
SELECT file_name, fields, [lower(name) FOR name IN header] AS names, is_header, is_named,
       trim(line_text, ' ') = '' AS is_blank,
       if(bool_or(is_named) OVER (), is_named, file_name LIKE '%.csv') AS selected
FROM placed

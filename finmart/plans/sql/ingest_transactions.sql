-- uses: csv_records
SELECT * EXCLUDE (file_name, is_named, selected), TIMESTAMP '2025-12-03 06:00:00' AS _loaded_at
FROM csv_records WHERE selected

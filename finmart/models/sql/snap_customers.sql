-- uses: transaction_versions
WITH runs(run_no, run_time) AS (
    VALUES (1, TIMESTAMP '2024-04-01'), (2, TIMESTAMP '2024-10-01'),
           (3, TIMESTAMP '2025-04-01'), (4, TIMESTAMP '2025-12-03')
), assigned AS (
    SELECT *, coalesce((SELECT min(run_no) FROM runs WHERE run_time > _source_loaded_at), 4) AS run_no
    FROM transaction_versions
), extracts AS (
    SELECT DISTINCT ON (card_number, run_no) *, to_json([city, state, zip_code, job])::VARCHAR AS tracked
    FROM (FROM assigned QUALIFY version_no = max(version_no) OVER (PARTITION BY trans_num, run_no))
    WHERE card_number IS NOT NULL
    ORDER BY _source_loaded_at DESC, transaction_at DESC NULLS LAST, trans_num DESC NULLS LAST
), streaks AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY card_number, tracked ORDER BY run_no) AS streak
    FROM extracts
), versions AS (
    SELECT *, max(run_no) OVER same + 1 AS closing_run FROM streaks
    WINDOW same AS (PARTITION BY card_number, tracked, streak)
    QUALIFY run_no = min(run_no) OVER same
)
SELECT card_number, first_name, last_name, gender, street, city, state, zip_code, latitude, longitude,
       city_pop, job, date_of_birth, _source_loaded_at,
       md5(card_number || '-' || strftime(opening.run_time, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       opening.run_time AS updated_at, opening.run_time AS valid_from, closing.run_time AS valid_to
FROM versions JOIN runs opening USING (run_no) LEFT JOIN runs closing ON closing.run_no = closing_run

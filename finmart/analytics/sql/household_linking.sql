-- uses: dim_customers
WITH RECURSIVE cards AS (
    SELECT card_number, date_of_birth, nullif(lower(COLUMNS('^(first_name|last_name|street|zip_code)$')), '')
    FROM dim_customers WHERE card_number IS NOT NULL
), links AS (
    SELECT a.card_number AS card, b.card_number AS other
    FROM cards a JOIN cards b USING (first_name, last_name, date_of_birth)
    UNION
    SELECT a.card_number, b.card_number FROM cards a JOIN cards b USING (street, zip_code)
), reachable AS (
    SELECT card_number, card_number AS reached FROM cards
    UNION
    SELECT card_number, other FROM reachable JOIN links ON card = reached
)
SELECT card_number, min(reached) AS household_id, count(*) AS household_size
FROM reachable GROUP BY card_number

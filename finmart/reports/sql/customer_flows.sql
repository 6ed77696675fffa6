-- uses: snap_customers
WITH changes AS (
    SELECT coalesce(n.valid_from, o.valid_to) AS run_time, o.state AS old_state, n.state AS new_state,
           o.scd_id IS NOT NULL AS was_there, n.scd_id IS NOT NULL AS is_there
    FROM (FROM snap_customers WHERE valid_to IS NOT NULL) o
    FULL JOIN snap_customers n ON o.card_number = n.card_number AND o.valid_to = n.valid_from
    WHERE was_there <> is_there OR o.state IS DISTINCT FROM n.state
), flows AS (
    SELECT run_time, new_state AS state, if(was_there, 'moved_in', 'joined') AS flow FROM changes WHERE is_there
    UNION ALL SELECT run_time, old_state, if(is_there, 'moved_out', 'lapsed') FROM changes WHERE was_there
)
SELECT run_time, state, count(*) FILTER (flow = 'joined') AS joined, count(*) FILTER (flow = 'moved_in') AS moved_in,
       count(*) FILTER (flow = 'moved_out') AS moved_out, count(*) FILTER (flow = 'lapsed') AS lapsed,
       (SELECT count(*) FROM snap_customers s
        WHERE s.state IS NOT DISTINCT FROM flows.state
          AND valid_from <= run_time AND coalesce(valid_to > run_time, true)) AS card_count
FROM flows GROUP BY run_time, state

WITH feed AS (
    SELECT partition, "offset", reject_reason FROM classified WHERE topic = 'candles'
), ends AS (
    SELECT partition, max("offset") AS last_offset FROM feed GROUP BY ALL
), reads AS (
    SELECT run_at, marks.partition,
        CASE
            WHEN low_offset IS NULL OR high_offset IS NULL THEN 'left_out'
            WHEN low_offset >= high_offset THEN 'empty'
            WHEN last_offset >= high_offset - 1 THEN 'complete'
            ELSE 'short'
        END AS state,
        count("offset") FILTER (reject_reason IS NULL) AS accepted,
        min("offset" - low_offset) AS start_gap
    FROM partition_marks AS marks
    LEFT JOIN ends ON ends.partition = marks.partition
    LEFT JOIN feed ON feed.partition = marks.partition AND "offset" >= low_offset AND "offset" < high_offset
    WHERE topic = 'candles'
    GROUP BY ALL
), runs AS (
    SELECT run_at, bool_and(state <> 'short') AND sum(accepted) > 0 AS replaced, sum(accepted)::BIGINT AS written
    FROM reads
    GROUP BY run_at
), archives AS (
    SELECT run_at, replaced,
        coalesce(arg_max(written, run_at) FILTER (replaced) OVER (ORDER BY run_at), 0) AS archive_rows
    FROM runs
)
SELECT * FROM reads JOIN archives USING (run_at)

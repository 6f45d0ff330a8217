WITH loads AS (
    SELECT topic, partition, count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
    FROM candle_log
    GROUP BY ALL
), leaders AS (
    SELECT topic, partition, stock_code AS top_stock, count(*) AS top_messages
    FROM well_formed
    WHERE stock_code IS NOT NULL
    GROUP BY topic, partition, stock_code
    QUALIFY row_number() OVER (PARTITION BY topic, partition ORDER BY count(*) DESC, stock_code) = 1
)
SELECT topic, partition, messages, value_bytes, messages / sum(messages) OVER (PARTITION BY topic) AS topic_share,
    top_stock, coalesce(top_messages, 0) AS top_messages
FROM loads
LEFT JOIN leaders USING (topic, partition)

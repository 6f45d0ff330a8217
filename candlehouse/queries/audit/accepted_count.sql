SELECT topic, make_timestamp(epoch_us(timestamp) + 9 * 3600 * 1000000::BIGINT)::DATE AS message_date,
    count(*) FILTER (reject_reason IS NULL) AS accepted, count(reject_reason) AS rejected
FROM classified
GROUP BY ALL

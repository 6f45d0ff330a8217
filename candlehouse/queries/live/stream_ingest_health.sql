SELECT topic, to_timestamp((floor(epoch_us(timestamp) / 300000000) - back) * 300) AS starts_at,
    count(*) AS messages, count(reject_reason) AS rejected, 20 * count(reject_reason) > count(*) AS alert
FROM classified, unnest([0, 1, 2]) AS slides (back)
GROUP BY ALL

SELECT stores.*, count(*) AS archive_rows, count(DISTINCT (year, month, day, stock_code)) AS archive_folders
FROM feed_rows,
    (VALUES ('http://store-a.example:9000', 'key-a', true, false), ('https://store-b.example', 'key-b', true, true))
        AS stores(endpoint, access_key, path_style, tls)
GROUP BY ALL

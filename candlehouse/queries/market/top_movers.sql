SELECT trade_date, side,
    (row_number() OVER (
        PARTITION BY trade_date, side ORDER BY if(side = 'gainer', -ratio, ratio), stock_code
    ))::INT AS rank,
    stock_code, ratio
FROM (
    SELECT stock_code, trade_date, arg_max(close, bar_end) / arg_min(open, bar_end) AS ratio,
        if(ratio > 1, 'gainer', 'loser') AS side
    FROM bars
    GROUP BY stock_code, trade_date
)
WHERE ratio <> 1
QUALIFY rank <= 10

SELECT stock_code, trade_date,
    arg_min(open, bar_end) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_end) AS close,
    count(*) AS bars
FROM bars
GROUP BY ALL

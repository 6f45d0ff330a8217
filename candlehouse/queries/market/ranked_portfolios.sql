WITH moves AS (
    SELECT stock_code, trade_date, arg_max(close, bar_end) / arg_min(open, bar_end) AS move
    FROM bars
    WHERE stock_code IN (SELECT stock_code FROM stock_listings)
    GROUP BY ALL
), steps AS (
    SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS held_on FROM trading_days
), held AS (
    SELECT stock_code, trade_date AS ranked_on, held_on,
        1 + 5 * (row_number() OVER (PARTITION BY trade_date ORDER BY move, stock_code) - 1)
            // count(*) OVER (PARTITION BY trade_date) AS portfolio
    FROM moves JOIN steps USING (trade_date)
    WHERE held_on IN (SELECT trade_date FROM moves)
), days AS (
    SELECT held.held_on AS trade_date, held.portfolio::INT AS portfolio, count(*) AS stocks,
        count(*) FILTER (held.portfolio IS DISTINCT FROM earlier.portfolio) AS entered,
        avg(coalesce(move, 1)) AS growth
    FROM held
    LEFT JOIN held AS earlier ON earlier.stock_code = held.stock_code AND earlier.held_on = held.ranked_on
    LEFT JOIN moves ON moves.stock_code = held.stock_code AND moves.trade_date = held.held_on
    GROUP BY 1, 2
)
SELECT *, product(growth) OVER (PARTITION BY portfolio ORDER BY trade_date) AS equity FROM days

-- Each day is walked bar by bar. A row is the state after its bar, with the trade that the bar's open ended.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER day AS step, lead(bar_end) OVER day IS NULL AS is_last,
        coalesce(close > max(high) OVER (day ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), false) AS breaks_out
    FROM bars
    WINDOW day AS (PARTITION BY stock_code, trade_date ORDER BY bar_end)
), walk AS (
    SELECT stock_code, trade_date, step, is_last, bar_end, open, close, false AS signal, 0::DOUBLE AS peak,
        NULL::STRUCT(ends TIMESTAMPTZ, price DOUBLE) AS held, NULL::STRUCT(ends TIMESTAMPTZ, price DOUBLE) AS sold
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT stock_code, trade_date, step, is_last, bar_end, open, close,
        CASE WHEN held IS NULL THEN breaks_out ELSE 100 * close <= 99 * peak END, peak, held, sold
    FROM (
        SELECT bar.*,
            CASE WHEN walk.held IS NULL THEN bar.close ELSE greatest(walk.peak, bar.close) END AS peak,
            CASE WHEN NOT walk.signal THEN walk.held
                WHEN walk.held IS NULL THEN {ends: bar.bar_end, price: bar.open} END AS held,
            CASE WHEN walk.signal THEN walk.held END AS sold
        FROM walk
        JOIN numbered AS bar
            ON (bar.stock_code, bar.trade_date, bar.step) = (walk.stock_code, walk.trade_date, walk.step + 1)
    )
), trades AS (
    SELECT stock_code, sold AS entry, bar_end AS exit_end, open AS exit_price FROM walk WHERE sold IS NOT NULL
    UNION ALL
    SELECT stock_code, held, bar_end, close FROM walk WHERE is_last AND held IS NOT NULL
)
SELECT stock_code, entry.ends AS entry_end, exit_end, entry.price AS entry_price, exit_price,
    0.998 * exit_price / entry.price AS growth,
    product(0.998 * exit_price / entry.price) OVER (PARTITION BY stock_code ORDER BY entry.ends) AS equity
FROM trades

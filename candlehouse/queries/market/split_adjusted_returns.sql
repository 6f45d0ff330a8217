WITH closes AS (
    SELECT stock_code, trade_date, arg_max(close, bar_end) AS close FROM bars GROUP BY ALL
), adjusted AS (
    SELECT closes.*, close * coalesce(product(old_shares / new_shares), 1) AS adjusted_close
    FROM closes
    LEFT JOIN (SELECT DISTINCT * FROM stock_splits WHERE old_shares > 0 AND new_shares > 0) AS splits
        ON splits.stock_code = closes.stock_code AND effective_on > trade_date
    GROUP BY closes.stock_code, trade_date, close
)
SELECT *, adjusted_close / lag(adjusted_close) OVER (PARTITION BY stock_code ORDER BY trade_date) AS gross_return
FROM adjusted

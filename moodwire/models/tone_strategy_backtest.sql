WITH market AS (
    SELECT trading_day, date_trunc('month', trading_day) AS month, avg(own) AS market_return
    FROM (
        SELECT trading_day, security_id, avg(DISTINCT daily_return) AS own
        FROM stock_returns WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
), tones AS (
    SELECT theme, mention_time_date AS day, avg(mention_doc_tone) AS tone
    FROM mentions JOIN $theme_occurrences ON mention_identifier = document_identifier
    WHERE gkg_date <= mention_time_date AND mention_doc_tone IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT later.theme, later.tone - earlier.tone AS move, market.*
    FROM tones later
    JOIN tones earlier ON earlier.theme = later.theme AND earlier.day + 1 = later.day
    JOIN market ON trading_day = later.day + 1
), lines AS (
    SELECT months.month, theme, regr_slope(market_return, move) AS slope,
           regr_intercept(market_return, move) AS intercept
    FROM (SELECT DISTINCT month FROM market) months JOIN pairs ON pairs.month < months.month
    GROUP BY months.month, theme
    HAVING count(*) >= 60 AND stddev(move) > 1e-6 AND stddev(market_return) > 1e-6
    QUALIFY 5 >= row_number() OVER (
        PARTITION BY months.month ORDER BY round(abs(corr(market_return, move)), 9) DESC, theme
    )
), days AS (
    SELECT trading_day, market.market_return, count(theme)::INT AS n_themes,
           avg(intercept + slope * move) AS forecast,
           coalesce(sign(forecast), 0)::INT AS position
    FROM market LEFT JOIN (pairs JOIN lines USING (month, theme)) USING (trading_day)
    GROUP BY trading_day, market.market_return
)
SELECT *, position * market_return AS strategy_return,
       product(1 + position * market_return) OVER (ORDER BY trading_day) AS equity
FROM days

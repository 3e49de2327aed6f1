-- Series with an hourly price more than 5 % from the median of three or more venues.
SELECT exchange, symbol_canonical, count(*) AS hours_compared,
       count(*) FILTER (ratio < 0.95 OR ratio > 1.05) AS hours_off,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM (SELECT *, price / ((prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2)
                 AS ratio
      FROM (SELECT *, list_sort(list(price) OVER (PARTITION BY symbol_canonical, hour_start))
                       AS prices
            FROM ${hourly_prices})
      WHERE len(prices) >= 3)
GROUP BY exchange, symbol_canonical
HAVING hours_off > 0

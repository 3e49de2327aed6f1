-- Each distinct poll's responses, one per row, and whether each is a JSON object.
SELECT *, json_type(if(json_valid(body), body, 'null')) = 'OBJECT' AS readable
FROM (UNPIVOT (SELECT DISTINCT * FROM polls) ON rates, tickers, open_interest
      INTO NAME feed VALUE body)

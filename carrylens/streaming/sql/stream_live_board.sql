-- Once all rows are in, the board is the batch answer.
SELECT * FROM ${latest_funding}

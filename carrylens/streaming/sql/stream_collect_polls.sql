-- Once all polls are in, the history is the batch collector's.
SELECT * FROM ${collect_polls_to_lake}

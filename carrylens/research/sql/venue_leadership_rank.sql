-- Thirty PageRank iterations over the leadership votes.
WITH RECURSIVE votes AS ${leadership_votes},
nodes AS (
    SELECT exchange, sum(leads)::BIGINT AS leads, sum(follows)::BIGINT AS follows,
           count(*) OVER () AS size
    FROM (SELECT target AS exchange, weight AS leads, 0 AS follows FROM votes
          UNION ALL SELECT source, 0, weight FROM votes)
    GROUP BY exchange),
shares AS (
    SELECT a.exchange AS giver, b.exchange AS taker, a.size,
           if(a.follows = 0, 1 / a.size, coalesce(weight, 0) / a.follows) AS share
    FROM nodes a CROSS JOIN nodes b
    LEFT JOIN votes ON source = a.exchange AND target = b.exchange),
scores AS (
    SELECT 0 AS iteration, exchange, 1 / size AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, taker, 15e-2 / size + 85e-2 * sum(score * share)
    FROM scores JOIN shares ON giver = exchange
    WHERE iteration < 30
    GROUP BY iteration, taker, size)
SELECT exchange, leads, follows, score FROM nodes JOIN scores USING (exchange) WHERE iteration = 30

-- The log lines that parse, taken apart.
SELECT log_line, try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
       part.event, part.exchange, part.rest
FROM (SELECT log_line, regexp_extract(
                 log_line,
                 '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) [^ ]+ [^ ]+ :: '
                     || '([^ ]+) exchange=([^ ]+)(.*)',
                 ['stamp', 'event', 'exchange', 'rest']) AS part
      FROM collector_logs)
WHERE logged_at IS NOT NULL

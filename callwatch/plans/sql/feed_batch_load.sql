WITH {feed_intervals},
{parsed_lines}
SELECT batch_start, count(*) AS n_lines, count(*) FILTER (WHERE NOT is_malformed) AS n_calls, count(*) FILTER (WHERE is_malformed) AS n_rejected FROM parsed_lines GROUP BY batch_start

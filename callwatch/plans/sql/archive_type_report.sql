WITH {archive_lines},
{parsed_lines}
, raw AS (SELECT call_type, count(*) AS n_calls FROM parsed_lines GROUP BY call_type),
clean AS (SELECT translate(call_type, '"-|,', '') AS call_type, CAST(sum(n_calls) AS BIGINT) AS n_calls FROM raw WHERE call_type IS NOT NULL GROUP BY 1)
SELECT 'raw' AS section, CAST(1 AS BIGINT) AS position, 'DataFrame: uncleansed count: ' || (SELECT count(*) FROM raw) AS line
UNION ALL
SELECT 'raw', 1 + row_number() OVER (ORDER BY n_calls DESC, call_type NULLS FIRST), '(' || coalesce(call_type, 'null') || ', ' || n_calls || ')' FROM raw
UNION ALL
SELECT 'cleaned', 1, 'cleansed count: ' || (SELECT count(*) FROM clean)
UNION ALL
SELECT 'cleaned', 1 + row_number() OVER (ORDER BY n_calls DESC, call_type), '(' || call_type || ', ' || n_calls || ')' FROM clean

-- Archive replay: every file is one batch, ranked by file_time then file_name from 0;
-- lines equal to the archive_replay header are dropped.
replay_files AS (
    SELECT file_name, row_number() OVER (ORDER BY max(file_time), file_name) - 1 AS batch_id
    FROM call_lines GROUP BY file_name
),
source_lines AS (
    SELECT f.batch_id, l.file_name, l.line_no, l.value
    FROM call_lines l JOIN replay_files f USING (file_name)
    WHERE l.value IS DISTINCT FROM (SELECT header_line FROM monitor_settings WHERE monitor_name = 'archive_replay')
)

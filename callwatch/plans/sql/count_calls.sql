WITH {archive_lines}
SELECT count(*) AS n_lines FROM source_lines

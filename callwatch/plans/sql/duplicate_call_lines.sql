WITH {archive_lines}
SELECT value, count(*) AS n_copies, count(DISTINCT file_name) AS n_files FROM source_lines GROUP BY value HAVING count(*) >= 2

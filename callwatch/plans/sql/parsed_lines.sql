-- The lines of `source_lines` (any columns plus `value`), split into the seven call fields.
-- A comma separates two fields when an even number of double quotes follows it; the
-- line is cut at every comma, and pieces are joined back into fields by counting, for
-- each piece, the separating commas before it.
parsed_lines AS (
    SELECT
        * EXCLUDE (pieces, quotes, seps, field_of, fields, n_fields),
        (raw_line IS NULL OR n_fields > 7) AS is_malformed,
        CASE WHEN raw_line IS NULL OR n_fields > 7 THEN NULL ELSE fields[1] END AS address,
        CASE WHEN raw_line IS NULL OR n_fields > 7 THEN NULL ELSE fields[2] END AS call_type,
        CASE WHEN raw_line IS NULL OR n_fields > 7 THEN NULL ELSE fields[3] END AS date_time,
        CASE WHEN raw_line IS NULL OR n_fields > 7 THEN NULL ELSE fields[4] END AS latitude,
        CASE WHEN raw_line IS NULL OR n_fields > 7 THEN NULL ELSE fields[5] END AS longitude,
        CASE WHEN raw_line IS NULL OR n_fields > 7 THEN NULL ELSE replace(fields[6], '"', '') END AS report_location,
        CASE WHEN raw_line IS NULL OR n_fields > 7 THEN NULL ELSE fields[7] END AS incident_id
    FROM (
        SELECT *,
            1 + coalesce(list_sum(list_transform(seps, lambda s: s::INT)), 0) AS n_fields,
            list_transform(range(1, 8), lambda k: array_to_string(
                list_transform(list_filter(list_zip(pieces, field_of), lambda x: x[2] = k), lambda x: x[1]), ',')) AS fields
        FROM (
            SELECT *,
                list_transform(range(1, len(pieces) + 1),
                    lambda i: 1 + coalesce(list_sum(list_transform(seps[1:i - 1], lambda s: s::INT)), 0)) AS field_of
            FROM (
                SELECT *,
                    list_transform(range(1, len(pieces)),
                        lambda j: coalesce(list_sum(quotes[j + 1:]), 0) % 2 = 0) AS seps
                FROM (
                    SELECT *, list_transform(pieces, lambda p: length(p) - length(replace(p, '"', ''))) AS quotes
                    FROM (
                        SELECT * EXCLUDE (value), value AS raw_line,
                               string_split(rtrim(value, ','), ',') AS pieces
                        FROM source_lines
                    )
                )
            )
        )
    )
)

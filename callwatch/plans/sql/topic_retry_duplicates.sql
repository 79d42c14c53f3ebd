SELECT "partition", "offset", first_offset FROM (
    SELECT "partition", "offset", min("offset") OVER (PARTITION BY "partition", "key", "value") AS first_offset
    FROM topic_records
) WHERE "offset" > first_offset

SELECT "partition", "offset", CAST(octet_length("value") AS INTEGER) AS n_bytes
FROM topic_records WHERE "value" IS NOT NULL AND try(decode("value")) IS NULL

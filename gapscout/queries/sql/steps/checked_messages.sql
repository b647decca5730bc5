-- Each message once, with its JSON body and the reason for refusing it, if there is one.
WITH decoded AS (SELECT DISTINCT ON (message_id) *, try(decode(payload)) AS text FROM rf_messages),
parsed AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS body FROM decoded),
mistyped AS (
    SELECT message_id FROM parsed, json_each(body) field
    WHERE field.type <> 'NULL' AND CASE
        WHEN field.key IN ('sector_id', 'h3_index') THEN field.type <> 'VARCHAR'
        WHEN field.key IN ('rsrp_dbm', 'sinr_db', 'cqi', 'throughput_mbps')
            THEN field.type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        WHEN field.key = 'is_peak_hour' THEN field.type <> 'BOOLEAN'
        WHEN field.key IN ('call_attempts', 'dropped_calls') THEN field.type NOT IN ('BIGINT', 'UBIGINT') END
)
SELECT *, list_filter(['sector_id', 'h3_index'], lambda name: (body ->> name) IS NULL) AS missing,
       CASE WHEN text IS NULL THEN 'encoding'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' OR message_id IN (FROM mistyped) THEN 'malformed'
            WHEN (body ->> 'sector_id') IS NULL OR (body ->> 'h3_index') IS NULL THEN 'missing_fields' END AS reason
FROM parsed

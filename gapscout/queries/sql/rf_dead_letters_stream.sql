SELECT message_id, 'rf_performance' AS domain, reason,
       CASE WHEN reason = 'missing_fields' THEN array_to_string(missing, ',') END AS missing_fields,
       CASE reason WHEN 'encoding' THEN 'payload is not valid UTF-8'
            WHEN 'malformed' THEN 'payload is not one JSON object with the declared field types'
            ELSE 'Missing required fields: [''' || array_to_string(missing, ''', ''') || ''']' END AS error,
       coalesce(text, 'hex:' || hex(payload)) AS record
FROM $checked_messages WHERE reason IS NOT NULL

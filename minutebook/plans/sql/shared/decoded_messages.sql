-- Each log message once, with its event or the reason why it has none.
WITH objects AS (
    SELECT DISTINCT *,
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN NULL
                WHEN json_type(payload) = 'OBJECT' THEN payload END AS item
    FROM log_messages
), members AS (
    SELECT *, list_reverse(json_keys(item)) AS keys,
           list_reverse(json_type(item, '$.*')) AS kinds,
           list_reverse(json_extract_string(item, '$.*')) AS texts
    FROM objects
), fields AS (
    SELECT *, kinds[list_position(keys, 'value')] AS value_kind,
           if(value_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(texts[list_position(keys, 'value')] AS DOUBLE), NULL) AS "value",
           [if(kinds[list_position(keys, k)] = 'VARCHAR', texts[list_position(keys, k)], NULL)
            FOR k IN ['eventId', 'tenantId', 'type', 'occurredAt']] AS strings
    FROM members
), timed AS (
    SELECT *, strings[1] AS event_id, strings[2] AS tenant_id, strings[3] AS event_type,
           if(regexp_full_match(strings[4],
                  '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d))?'),
              try_cast(regexp_replace(strings[4], '(\.\d{3})\d+', '\1') AS TIMESTAMPTZ), NULL) AS occurred_at
    FROM fields
)
SELECT topic, partition_id, log_offset, appended_at, msg_key, payload,
       event_id, tenant_id, event_type, "value", occurred_at,
       strftime(occurred_at, '%Y-%m-%dT%H:%M:00.000Z') AS bucket,
       CASE WHEN payload IS NULL THEN NULL
            WHEN item IS NULL THEN 'not_object'
            WHEN event_id IS NULL THEN 'bad_event_id'
            WHEN event_type IS NULL THEN 'bad_type'
            WHEN value_kind <> 'NULL' AND NOT coalesce(isfinite("value"), false) THEN 'bad_value'
            WHEN occurred_at IS NULL THEN 'bad_time' END AS reason,
       payload IS NOT NULL AND reason IS NULL AS is_usable
FROM timed

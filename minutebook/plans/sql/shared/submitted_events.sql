-- Every element of every request with its fields and its verdict. Of a repeated key the last counts.
WITH bodies AS (
    SELECT request_id, received_at,
           CASE kind WHEN 'ARRAY' THEN json_extract(body, '$[*]') WHEN 'OBJECT' THEN [body::JSON] END AS items
    FROM {{parsed_requests}}
), elements AS (
    SELECT request_id, received_at, (generate_subscripts(items, 1) - 1)::INT AS event_index, unnest(items) AS item
    FROM bodies
), members AS (
    SELECT *, json_type(item) = 'OBJECT' AS is_object,
           list_reverse(json_keys(item)) AS keys,
           list_reverse(json_type(item, '$.*')) AS kinds,
           list_reverse(json_extract_string(item, '$.*')) AS texts
    FROM elements
), fields AS (
    SELECT request_id, received_at, event_index, is_object, keys,
           [if(kinds[list_position(keys, k)] = 'VARCHAR', texts[list_position(keys, k)], NULL)
            FOR k IN ['eventId', 'tenantId', 'type', 'occurredAt']] AS strings,
           if(kinds[list_position(keys, 'value')] IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(texts[list_position(keys, 'value')] AS DOUBLE), NULL) AS sent_value
    FROM members
), measured AS (
    SELECT *, strings[1] AS sent_id, strings[2] AS sent_tenant, strings[3] AS event_type, strings[4] AS sent_time,
           [length(regexp_replace(s, '[\x{10000}-\x{10FFFF}]', '..', 'g')) FOR s IN strings] AS units
    FROM fields
)
SELECT * EXCLUDE (strings, units),
       if(NOT is_object, ['event'], list_filter([
           if('eventId' NOT IN keys OR units[1] BETWEEN 1 AND 128, NULL, 'eventId'),
           if('tenantId' NOT IN keys OR units[2] BETWEEN 1 AND 64, NULL, 'tenantId'),
           if(units[3] BETWEEN 1 AND 64, NULL, 'type'),
           if('value' NOT IN keys OR isfinite(sent_value), NULL, 'value'),
           if('occurredAt' NOT IN keys
              OR regexp_full_match(sent_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
                 AND try_cast(sent_time[:10] AS DATE) IS NOT NULL, NULL, 'occurredAt')
       ], lambda name: name IS NOT NULL)) AS bad_fields
FROM measured

-- Distinct messages with their outcome, and the decoded order of the accepted ones.
WITH parsed AS (
    SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM order_messages
), typed AS (
    SELECT *, json_type(body, ['$.order_id', '$.customer_id', '$.country', '$.sale_date']) AS texts,
        json_type(body, ['$.amount', '$.quantity']) AS numbers,
        body ->> 'sale_date' AS day, try_cast(body ->> 'quantity' AS DOUBLE) AS units
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL OR json_type(body) <> 'OBJECT'
            OR len(json_keys(body)) > len(list_distinct(json_keys(body))) THEN 'malformed'
        WHEN list_count(texts || numbers) < 6 OR list_contains(texts || numbers, 'NULL')
            THEN 'missing'
        WHEN list_has_all(['VARCHAR'], texts)
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], numbers)
            AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(day AS DATE) >= DATE '0001-01-01'
            AND units = floor(units) AND units BETWEEN -2147483648 AND 2147483647 THEN 'accepted'
        ELSE 'mistyped'
    END AS outcome, CASE WHEN outcome = 'accepted' THEN body END AS accepted
    FROM typed
)
SELECT message_id, outcome, accepted ->> 'order_id' AS order_id,
    accepted ->> 'customer_id' AS customer_id, (accepted ->> 'sale_date')::DATE AS sale_date,
    (accepted ->> 'amount')::DOUBLE AS amount,
    (accepted ->> 'quantity')::DOUBLE::INTEGER AS quantity, accepted ->> 'country' AS country
FROM judged

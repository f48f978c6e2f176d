-- Each feed line's outcome and, if that is 'ok', its fields as text.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN if(json_type(line_text) = 'OBJECT', line_text, NULL) END AS object
    FROM src_event_lines
), members AS (
    SELECT record_no, member.key, last(member.value ->> '$' ORDER BY member.id) AS text
    FROM objects, json_each(object) member
    WHERE member.key IN ('application_id', 'old_status', 'new_status', 'event_timestamp')
    GROUP BY ALL
), usable AS (
    SELECT record_no, map(list(key), list(text)) AS fields FROM members GROUP BY record_no
    HAVING count(*) = 4 AND count(text) FILTER (key = 'application_id') = 1
)
SELECT
    record_no, file_date,
    CASE WHEN object IS NULL THEN 'malformed' WHEN fields IS NULL THEN 'missing_field' ELSE 'ok' END AS outcome,
    fields['application_id'] AS application_id, fields['old_status'] AS old_status,
    fields['new_status'] AS new_status, fields['event_timestamp'] AS event_timestamp
FROM objects LEFT JOIN usable USING (record_no)

-- Every distinct date text in the sources: its timestamp, whether it is blank, and its format label.
WITH texts AS (
    SELECT posted_date AS date_text FROM src_jobs
    UNION SELECT apply_date FROM src_applications
    UNION SELECT event_timestamp FROM src_workflow_events
    UNION SELECT event_timestamp FROM {{event_line_fields}}
), stripped AS (
    SELECT date_text, regexp_replace(date_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS content
    FROM texts
), bare AS (
    SELECT date_text, content, trim(trim(content, '"'), '''') AS v FROM stripped
), local_times AS (
    SELECT *, CASE
        WHEN v SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(v, '%Y-%m-%d')
        WHEN v SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(v, '%Y/%m/%d')
        WHEN v SIMILAR TO '\d{4}\.\d\d?\.\d\d?' THEN try_strptime(v, '%Y.%m.%d')
        WHEN v SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(v, '%d-%m-%Y')
        WHEN v SIMILAR TO '\d\d?-[A-Za-z]{3}-\d{4}' THEN try_strptime(v, '%d-%b-%Y')
        WHEN v SIMILAR TO '[A-Za-z]+ +\d\d?, +\d{4}' THEN try_strptime(v, ['%B %d, %Y', '%b %d, %Y'])
        WHEN v SIMILAR TO '\d{8}' THEN try_strptime(v, '%Y%m%d')
        WHEN v SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
            THEN try_cast(regexp_replace(v, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END AS local_time
    FROM bare
)
SELECT
    date_text,
    CASE WHEN year(local_time) > 0 THEN local_time - to_minutes(CASE
        WHEN v SIMILAR TO '.*[+-]\d\d:\d\d' THEN (v[-6] || '1')::INT * (v[-5:-4]::INT * 60 + v[-2:]::INT) ELSE 0 END)
    END AS parsed_at,
    coalesce(content, '') = '' AS is_blank,
    CASE
        WHEN coalesce(v, '') = '' THEN NULL
        WHEN v SIMILAR TO '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}' THEN 1
        WHEN v SIMILAR TO '\p{Nd}{4}/\p{Nd}{2}/\p{Nd}{2}' THEN 2
        WHEN v SIMILAR TO '\p{Nd}{4}\.\p{Nd}{2}\.\p{Nd}{2}' THEN 3
        WHEN v SIMILAR TO '\p{Nd}{2}-[A-Za-z]{3}-\p{Nd}{4}' THEN 4
        WHEN v SIMILAR TO '[A-Za-z]+ \p{Nd}{1,2}, \p{Nd}{4}' THEN 5
        WHEN v SIMILAR TO '\p{Nd}{2}-\p{Nd}{2}-\p{Nd}{4}' THEN 7
        WHEN v SIMILAR TO '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}T\p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2}' THEN 8
        ELSE 9
    END AS label_no
FROM local_times

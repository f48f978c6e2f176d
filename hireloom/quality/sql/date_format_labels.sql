SELECT * FROM (VALUES
    (1, 'YYYY-MM-DD (ISO standard)'),
    (2, 'YYYY/MM/DD (slash)'),
    (3, 'YYYY.MM.DD (dot)'),
    (4, 'DD-Mon-YYYY (abbreviated month)'),
    (5, 'Month DD, YYYY (full month)'),
    (6, 'Mon DD, YYYY (abbreviated month)'),
    (7, 'DD-MM-YYYY'),
    (8, 'ISO timestamp'),
    (9, 'UNMATCHED')
) AS labels (label_no, format_label)

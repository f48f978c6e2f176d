SELECT dataset, format_label, count(record_no) AS record_count
FROM (SELECT unnest(['jobs', 'applications']) AS dataset, * FROM {{date_format_labels}})
LEFT JOIN {{delivered_dates}} USING (dataset, label_no)
GROUP BY ALL

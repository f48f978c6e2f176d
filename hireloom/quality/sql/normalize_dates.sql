SELECT dataset, record_no, parsed_at, outcome FROM {{delivered_dates}}

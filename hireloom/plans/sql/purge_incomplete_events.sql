SELECT * FROM {{complete_events}}

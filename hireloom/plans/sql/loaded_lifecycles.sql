-- The lifecycle rows after the delivery is loaded.
WITH loaded_applications AS {{ingest_applications}}, loaded_events AS {{ingest_workflow_events}}
SELECT * FROM (
    WITH raw_applications AS (FROM loaded_applications), raw_workflow_events AS (FROM loaded_events)
    FROM {{application_lifecycles}}
)

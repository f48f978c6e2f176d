SELECT *, TIMESTAMP '2025-10-02' AS created_at, TIMESTAMP '2025-10-02' AS updated_at FROM {{application_lifecycles}}

"""Star schema table definitions, ETL control state and source extracts."""

"""Raw table schemas, table storage, CSV import/export and batch ingest."""

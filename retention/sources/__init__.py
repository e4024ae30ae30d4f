"""Reading the given tables and landed files, ingest, schemas and sinks."""

"""File-feed streams: line ingest, contact parsing with a quarantine, and a generated record feed."""

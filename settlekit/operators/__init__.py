"""DataFrame-to-DataFrame operators: reconciliation, audit, upsert, content, reviews."""

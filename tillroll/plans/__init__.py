"""End-to-end jobs: the batch refresh pipeline and the queries that read its tables."""

"""DataFrame-to-DataFrame operators: typing, enrichment, change tracking, dimensions, reports."""

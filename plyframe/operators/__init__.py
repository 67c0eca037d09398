"""Table-to-table jobs: parsing, scoring, reports and lookups."""

"""Data sources and sinks: exports, ID lists, reports, the warehouse and the database."""

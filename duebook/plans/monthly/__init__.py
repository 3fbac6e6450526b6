"""Monthly commission pipeline that builds twelve tables and two reports from the source data."""

"""Input: typed readers for the listening tables and the CSV export parser."""

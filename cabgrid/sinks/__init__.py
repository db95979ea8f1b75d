"""Writers: trip stores, the hourly mart table, its views and quarantine folders."""

"""Data quality checks that catch bad data before it distorts beta estimates."""

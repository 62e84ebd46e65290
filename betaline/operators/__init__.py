"""General-purpose DataFrame operators that Spark lacks, composed from its built-in operations."""

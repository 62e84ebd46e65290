"""Bar ingestion: the symbol universe, the text feed and the price service's raw JSON frames."""

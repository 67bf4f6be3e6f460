"""Network-measurement archive analytics on Spark: listing, parsing, de-duplication and reachability reports."""

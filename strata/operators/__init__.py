"""DataFrame operators: de-duplication, table changes, change feeds, history, quality, reshaping, layout."""

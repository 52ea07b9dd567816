"""Generic Spark operators: latest-by dedupe, ordered folds, calendar and range lookups."""

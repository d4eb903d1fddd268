"""Monthly temperature-anomaly series: landed lines to silver, gold and statistics."""

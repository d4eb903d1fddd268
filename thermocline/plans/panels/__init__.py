"""Wide yearly emission panels: landed CSV lines to silver, gold and rankings."""

"""Field realignment, stacking, validation and duplicate detection for manually entered contact worksheets."""

"""Training-data operators: mixing, de-duplication, packing, scoring, search and extraction."""

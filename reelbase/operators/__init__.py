"""Building blocks: relational helpers, validation, table merges, sketches, graphs."""

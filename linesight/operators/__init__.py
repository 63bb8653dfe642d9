"""DataFrame-to-DataFrame building blocks: parsers, range joins, ranking, tags, sketches."""

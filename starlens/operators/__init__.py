"""Table operators that Spark lacks as one call: global ranking, top-k, merges, sketches."""

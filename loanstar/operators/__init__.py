"""Table operators: cleaning, star schema, current state, data quality and entity resolution."""

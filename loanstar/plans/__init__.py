"""Plans: whole jobs and reports built from the operators, from staged tables to stored results."""

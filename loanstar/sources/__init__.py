"""Sources and sinks: staged tables, CSV landing folders, the versioned table store and JDBC."""

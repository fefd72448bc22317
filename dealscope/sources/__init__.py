"""Sources and sinks: declared-schema table readers, the page capture log, workbooks and report writers."""

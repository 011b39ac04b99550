"""Sources and sinks: tables, landed files, message feeds and the alert store."""

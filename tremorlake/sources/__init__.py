"""Sources and sinks: catalog CSV exports, stored tables, the event topic and file helpers."""

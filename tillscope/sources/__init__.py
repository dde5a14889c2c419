"""Data sources and sinks: raw exports, typed views, stored tables and report sinks."""

"""Data sources and sinks: tables, stores, JSON files, archives and topics."""

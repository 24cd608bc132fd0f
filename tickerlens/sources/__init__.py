"""Readers and writers: typed table scans, landed-line parsers and report and table sinks."""

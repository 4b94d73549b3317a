"""Composite plans: the report suite, the extract-report-write job and the
query entry points that read the project's tables from a folder."""

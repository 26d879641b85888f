"""Feeds and directories: declared schemas, scoped scans and directory loads."""

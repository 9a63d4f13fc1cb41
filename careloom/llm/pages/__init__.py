"""Main-content extraction for web pages. The entry points are in :mod:`.extraction`."""

"""Readers and writers: landed tables, feed payloads, stores, news, corpora, live timing."""

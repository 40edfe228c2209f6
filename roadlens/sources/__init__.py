"""Readers and writers: table folders, CSV exports, feed snapshots, the
readings topic, zone folders and serving tables."""

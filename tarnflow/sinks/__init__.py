"""Sinks: the keyed target table, reject logs, file folders, topics, console."""

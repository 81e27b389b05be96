"""streaming of the event lake."""

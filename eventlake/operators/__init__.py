"""operators of the event lake."""

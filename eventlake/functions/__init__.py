"""functions of the event lake."""

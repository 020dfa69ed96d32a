"""Data sources: the CSV archive, the drop folder, the message topic, the zone lookup and exported tables."""

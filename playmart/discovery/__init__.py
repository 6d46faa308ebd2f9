"""Music discovery: related songs and artists, derived from listening sessions."""

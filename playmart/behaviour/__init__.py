"""User behaviour analytics: sessions, retention, song feedback and service load."""

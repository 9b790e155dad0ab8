"""Web and app visitor behaviour analytics, derived from the event log."""

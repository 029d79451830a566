"""Ready-made reports and jobs over a message store."""

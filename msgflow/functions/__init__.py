"""Column-level building blocks: envelope, body rendering, first landing, body parsers."""

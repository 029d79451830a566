"""Publishing to the message log and to a live broker."""

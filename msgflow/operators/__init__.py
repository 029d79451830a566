"""Reusable relational operators: deliveries, idle-gap bursts, correlation chains, table maintenance."""

"""msgflow: message queues and topics as Spark tables and streams.

The library keeps a Parquet *message store* (a message log, its
acknowledgements and durable topic subscriptions) and offers:

* ``functions``  column-level building blocks: the five-column message
  envelope, rendering rows as message bodies, first-landing deduplication
  and body parsers;
* ``sources``    batch reads of queues (read, consume) and the live-broker
  data source;
* ``sinks``      batch publishing to the log and to a live broker;
* ``streaming``  Structured Streaming reads, consumes, publishes, relays and
  event-time jobs over the log;
* ``operators``  reusable relational operators: deliveries, idle-gap bursts,
  correlation chains and table maintenance;
* ``plans``      ready-made reports and jobs that take a store root.

All times are UTC; :func:`msgflow.session.ensure_utc` pins the session
time zone.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

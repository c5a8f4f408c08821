"""Structured Streaming jobs and their durable sinks.

* ``running``  running counts over the landing folder (update mode), the
  changelog stream, per-batch totals and location history, a raw line copy
* ``publish``  the published status table: a changelog partitioned by batch,
  folded by readers; reset, compaction and checkpoint ownership
* ``push``     delivery of every changed count to an outside consumer
  (HTTP or a delivery log) through a ``ForeachWriter``
* ``logs``     streams over the service's logs: posts landed and counted per
  5-second window, update requests upserted into the status
"""

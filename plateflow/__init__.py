"""plateflow: road-traffic analytics on Spark.

Number-plate sensors report every vehicle they see as a small JSON message. plateflow decodes those messages
into typed readings and computes, as ordinary Spark DataFrame jobs that work in batch and in Structured
Streaming alike:

* vehicle counts per sensor and vehicle type (5 s intervals, running totals with an idle restart, 30 s windows),
* average speed per sensor over 30 minute windows,
* alerts for plates seen at several sensors within two minutes (cloned or misread plates),
* the keyed result tables those analyses keep current, and data-quality reports over the message topic.
"""

__version__ = "0.1.0"

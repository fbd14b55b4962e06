"""logflow: log and event analytics on Spark DataFrames and Structured Streaming.

The package turns raw access-log topic records into typed requests and counts
them per URL path in event-time windows, and offers table jobs over a database
change log, a statement log and a task tree.  Every operator is a function from
DataFrame to DataFrame built from Spark's built-in expressions, so Catalyst
plans, prunes and pushes down the whole job.

Layout:

* ``sources``   -- table schemas, table readers, topic sources and decoders
* ``functions`` -- column expressions shared by operators (parsing, time, JSON)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``streaming`` -- checkpointed Structured Streaming jobs
* ``plans``     -- named jobs that read a folder of tables and return a result

``python -m logflow <module>.<job> <tables folder> <output>`` runs one named
job and stores its result.
"""

__version__ = "0.1.0"

"""questlog: turn timestamped tabletop-game transcripts into structured, queryable events.

The library is a set of ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform`` and run unchanged in batch or in Structured Streaming:

* ``questlog.functions``  column expressions (time offsets, whitespace, JSON values)
* ``questlog.sources``    topic rows, transcripts, recordings, sinks and served tables
* ``questlog.operators``  replies, context, the model fold, dashboard and audit queries
* ``questlog.streaming``  continuous enrichment, indexing and the live dashboard
* ``questlog.plans``      end-to-end jobs, and every query run over a folder of tables
* ``questlog.models``     the model interface, an offline rule model and an HTTP backend
"""

__version__ = "0.1.0"

"""bidlens: ad-auction log analytics on Spark DataFrames.

The package turns raw mobile ad-auction log lines into a typed table and
builds delivery funnels, user tag profiles, geo enrichment, POI statistics
and entity grouping from it.  Every operator is a plain function from
DataFrames to DataFrames, expressed with built-in Spark SQL functions so
that Catalyst can prune columns, push filters and pick join strategies.

Sub-packages:

* ``sources``   - readers, parsers and writers (log lines, dictionaries, sinks)
* ``functions`` - column-level building blocks (number rules, geohash, JSON)
* ``operators`` - table operators (funnels, tags, geo, POI, profiles, graph)
* ``plans``     - end-to-end jobs over a folder of input tables
* ``streaming`` - Structured Streaming versions of the continuous reports
"""

__version__ = "0.1.0"

"""kgframe: Spark DataFrame operators for RDF graphs and the device, log, text and XML data around them.

Every operator is a plain function from DataFrames (or paths) to a DataFrame, built from Spark SQL
expressions so that Catalyst plans the whole job and the work scales with the cluster.

Layout:

* ``kgframe.sources``   readers: N-Triples, RDF/XML, XML records, text, Parquet, Avro, JSON
* ``kgframe.sinks``     writers: N-Triples, Parquet, Avro, CSV, run folders, per-entity JSON exports
* ``kgframe.functions`` column-level helpers: RDF terms, JVM split rules, XSD lexical checks, JSON
* ``kgframe.operators`` DataFrame-to-DataFrame transforms: pattern matching, statistics, text, periods
* ``kgframe.plans``     end-to-end jobs that wire sources, operators and sinks together
* ``kgframe.streaming`` Structured Streaming versions of the incremental jobs
* ``kgframe.api``       every reader, writer and operator in one namespace
* ``kgframe.session``   recommended session settings and the shared checkpoint folder
"""

__version__ = "0.1.0"

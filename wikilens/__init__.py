"""wikilens: Spark jobs over wiki category metadata.

The library reads exports of a wiki's page, category and category-link tables,
a membership table rebuilt from the links, and a last-editor table. It ranks
each author's most-edited categories, finds leaf categories by stored counters
or by the link graph, audits the tables against each other, walks the category
hierarchy, and keeps running counts over streams of new rows.

Layout:

* ``sources``   - readers: catalog tables, parquet folders, raw tab-separated lines.
* ``sinks``     - writers: tab-separated reports, replaced tables, keyed upsert logs.
* ``functions`` - column expressions (IP detection, title normalisation, UTC months).
* ``operators`` - reusable DataFrame operators (top-k, NOT IN, graph walks, sketches).
* ``plans``     - the queries, as lazy DataFrame -> DataFrame functions.
* ``jobs``      - entry points taking ``(spark, data_dir)``: read, run, write.
* ``streaming`` - Structured Streaming versions of the running counts.
* ``session``   - settings for large clusters (AQE, skew joins, partition sizes).

``python -m wikilens`` runs the reports or any query from the command line.
"""

__version__ = "0.1.0"

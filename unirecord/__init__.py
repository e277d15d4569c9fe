"""unirecord: consolidate messy, overlapping extracts into one reliable record per entity.

The package is organised the way the work flows:

* ``functions``  -- Column -> Column cleaning rules (null sentinels, dates, vocabularies, JSON).
* ``sources``    -- declared schemas and readers for the raw extracts, and the sinks.
* ``operators``  -- DataFrame -> DataFrame building blocks (id resolution, best row per key,
  enrichment, documents, identifier graphs, profiling, record linkage).
* ``plans``      -- the jobs: compositions of operators that read the extracts of one folder.
* ``streaming``  -- Structured Streaming and batch-upsert versions of the jobs.

Everything runs on built-in Spark expressions; no Python UDF sits in a hot path.
"""

__version__ = "0.1.0"

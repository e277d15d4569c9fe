"""Streaming and incremental versions of the jobs.

* ``changelog``   -- append-only keyed change logs; current state is the latest change per key.
* ``incremental`` -- the patient master maintained batch by batch, recomputing only the
  canonical ids a batch touches.
* ``history``     -- a dated, append-only history of each patient's document across runs.
* ``jobs``        -- Structured Streaming jobs over the extracts.
"""

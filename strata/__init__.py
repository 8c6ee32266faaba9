"""strata: layered commerce, marketing and open-data warehouse jobs on Spark.

The library turns landed raw tables (versioned commerce histories, marketing
platform exports, open-data API responses, landed CSV lines and file-audit
records) into curated dimensions, facts, bridges and reporting marts.  Every
job is a declarative DataFrame plan; Spark plans and executes it.

Packages:
    functions  -- column-expression helpers (keys, hashes, ratios, geo, JSON, dates)
    sources    -- readers and writers at the edges (tables, CSV lines, envelopes, sinks)
    operators  -- reusable table operators (versions, type 2 history, dense keys,
                  hierarchies, nearest neighbour, containment match, checks)
    plans      -- the jobs themselves, one module per subject area
    streaming  -- incremental jobs built on Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""geomarts: geo-analytics over a social network's event log, written as Spark jobs.

Every geotagged event is assigned to its nearest city zone; from that, the
library builds per-user mobility facts (current city, stays, home city,
itinerary), per-zone activity counts, and friend recommendations for users
who are close to each other, share a channel and have never been in contact.

Layout:

* ``functions``  -- column expressions (distance, time parsing, period labels).
* ``sources``    -- readers for the event log and the city file, and writers.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- whole jobs: marts, layers and reports over a data folder.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

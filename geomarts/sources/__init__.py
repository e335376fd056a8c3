"""Readers for the event log and the city file, and writers for the results."""

from geomarts.sources.cities import read_city_centres, read_city_time_zones, zone_dimension
from geomarts.sources.events import EVENT_SCHEMA, flatten_events, read_social_events
from geomarts.sources.layout import table_path, work_dir
from geomarts.sources.sinks import read_snapshot, write_snapshot

__all__ = [
    "EVENT_SCHEMA",
    "flatten_events",
    "read_snapshot",
    "read_city_centres",
    "read_city_time_zones",
    "read_social_events",
    "table_path",
    "work_dir",
    "write_snapshot",
    "zone_dimension",
]

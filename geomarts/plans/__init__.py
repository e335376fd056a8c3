"""Whole jobs over a data folder holding ``social_events``, ``city_centres`` and
``city_time_zones``. Each job function takes ``(spark, data_dir)`` plus
keyword parameters with the marts' defaults, and returns a DataFrame; jobs
that publish a table write it first and return it read back."""

"""DataFrame -> DataFrame building blocks of the marts and reports."""

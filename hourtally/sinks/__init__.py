"""Sinks: the partitioned lake, the stage and catalog tables."""

"""Sources and sinks: input tables, message topics, and the stores maintained by the jobs."""

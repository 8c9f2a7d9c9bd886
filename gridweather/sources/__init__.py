"""Sources and sinks: input readers, stored API pages, table writers."""

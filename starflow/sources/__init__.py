"""Sources and sinks: star tables, the raw feed, CSV feed files, the warehouse
catalog and the text report."""

"""Jobs and reports: the batch and incremental warehouse loads, the star
reader, OLAP reports, approximate dashboards and feed profiles."""

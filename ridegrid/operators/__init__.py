"""DataFrame-level operators (``DataFrame -> DataFrame``) shared by the jobs."""

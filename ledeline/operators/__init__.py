"""DataFrame transformations used to build the jobs and reports. None of them writes output."""

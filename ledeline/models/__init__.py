"""Models of links, headlines and pages, all fitted and applied on Spark."""

"""Reports across polls and servers: trends, incidents, rankings and topology."""

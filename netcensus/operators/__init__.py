"""Distributed operators that Spark lacks: spatial joins, ranking, connected components, scaling."""

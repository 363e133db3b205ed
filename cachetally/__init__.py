"""Store the access logs of caching web proxies in Spark tables, and report on them."""

__version__ = "0.1.0"

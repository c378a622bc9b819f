"""Validated writes: requests are validated in batches, with the same results as running them sequentially in log order.

``arrivals`` reads the log, ``outcomes`` defines the rejection reasons, and ``judging`` validates a whole ``batch``,
including ``conflicts`` between requests and their ``side_effects``. ``client_keys``, ``entangled`` and ``loops`` add
support for the linked log. ``runs`` commits the result as a new version. The remaining modules are the jobs.
"""

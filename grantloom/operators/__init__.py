"""DataFrame transformations that depend on table schemas but never on storage locations.

Most are lazy. Those that reuse an expensive intermediate result materialize it eagerly with
:func:`grantloom.sources.scratch.materialize`.
"""

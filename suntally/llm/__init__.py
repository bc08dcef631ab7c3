"""Text preprocessing operators for language model training: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. ``plans`` binds each operator to a directory of corpus tables.
"""

from suntally.session import register_pickle_by_value

register_pickle_by_value(__name__)

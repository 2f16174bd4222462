"""Text corpus preparation for language model training.

Cleaning: ``near_duplicates``, ``line_dedup``, ``spot_signatures``, ``pseudonyms``, ``quality`` and ``toxicity``.
Assembly: ``mixing``, ``packing`` and ``preferences``. Search: ``vector_search``. ``queries`` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""

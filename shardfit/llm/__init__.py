"""Text corpus preparation for language model training: filtering, deduplication, sharding, token files and packing.

Most operators take a DataFrame with ``doc_id`` and ``text``; see :mod:`shardfit.llm.documents` for how they handle
edge cases. Predefined jobs are in :mod:`shardfit.llm.jobs`.
"""

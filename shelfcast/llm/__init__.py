"""Text corpus preparation for language-model training: filter, deduplicate, pack and shard.

Operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``). They select only the columns they need, so extra columns never cause name collisions.
Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

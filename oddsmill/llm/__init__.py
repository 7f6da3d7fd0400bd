"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
only the columns they specify, so extra columns never cause name collisions, and they process texts
of any length in full. Empty input produces empty output. Each operator documents how it handles
nulls, ties and duplicate rows. Embedding operators expect the schema described in
`oddsmill.llm.vectors`.
"""

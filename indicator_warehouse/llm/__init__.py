"""Training-data operators: packing, sharding, quality rules and classifiers,
vector search, token counts, language-model scores, near duplicates, toxicity
and byte-pair encoding over a table of documents.

Documents are rows of ``doc_id`` and ``text``; every operator reads just those
columns, so further columns, whatever their names, never clash. A null text
counts as an empty one unless the operator says otherwise.
"""
